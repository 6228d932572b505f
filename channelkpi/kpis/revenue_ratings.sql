-- The revenue comparison for the dealers of all regions.
-- uses: registered_dealers
WITH sums AS (
    SELECT dealer_code,
        coalesce(sum(sales_actual_mtd) FILTER (cal_year = 2026 AND cal_month = 6), 0) AS cy,
        coalesce(sum(sales_actual_mtd) FILTER (cal_year = 2025 AND cal_month = 6), 0) AS ly,
        round(10000000 * (cy - ly) / nullif(10000 * ly, 0)) / 10 + 0.0 AS pct
    FROM dealer_months
    GROUP BY dealer_code
)
SELECT dealer_code, dealer_name, country, region, dealer_city,
    round(cy)::BIGINT AS current_year_sales_eur,
    round(ly)::BIGINT AS last_year_sales_eur,
    round(cy - ly)::BIGINT AS sales_gap_eur,
    pct AS sales_growth_decline_pct,
    ['Decline', 'Flat', 'Growth'][sign(cy - ly) + 2] AS sales_performance_tag,
    6 AS comparison_month,
    ['Critical', 'Needs Monitoring', 'Stable'][
        ntile(3) OVER (PARTITION BY country ORDER BY coalesce(pct, -999999), dealer_code)
    ] AS dealer_health_tag
FROM sums
LEFT JOIN registered_dealers USING (dealer_code)
