-- uses: priced_lines, dealer_places
WITH counts AS (
    SELECT dealer_code,
        count(DISTINCT customer_code) FILTER (sales_month = '2026-06-01') AS cy,
        count(DISTINCT customer_code) FILTER (sales_month = '2025-06-01') AS ly,
        round(10000 * (cy - ly) / nullif(ly, 0)) / 100 + 0.0 AS pct
    FROM priced_lines
    GROUP BY dealer_code
)
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
    cy AS current_month_customer_count,
    ly AS last_year_same_month_customer_count,
    pct AS growth_degrowth_pct,
    ['Critical', 'Needs Monitoring', 'Stable'][ntile(3) OVER (
        PARTITION BY country
        ORDER BY coalesce(pct, -999999), dealer_code, dealer_master_country, region, dealer_city,
            district_area
    )] AS customer_growth_health_tag
FROM counts
LEFT JOIN dealer_places USING (dealer_code)
QUALIFY region = 'UK IR'
