-- uses: dealer_places, target_figures
SELECT * EXCLUDE (measure),
    (ntile(3) OVER (
        PARTITION BY country
        ORDER BY coalesce(m1_achv_pct, 0), dealer_code, dealer_name, dealer_master_country, region,
            dealer_city, district_area
    ))::INT AS m1_achv_tile,
    ['Critical', 'Needs Monitoring', 'Stable'][m1_achv_tile] AS m1_achievement_health_tag
FROM (SELECT DISTINCT dealer_code, dealer_name FROM dealer_master)
LEFT JOIN dealer_places USING (dealer_code)
LEFT JOIN (FROM target_figures WHERE measure = 'purchase') USING (dealer_code)
QUALIFY region = 'UK IR'
