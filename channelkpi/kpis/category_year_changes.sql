-- Both Junes for every dealer, geography and category of the region.
-- uses: priced_lines
WITH sums AS (
    SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
        category_alias,
        sum(if(belongs AND sales_month = '2026-06-01', amount, 0))::DECIMAL(28, 4) AS cy,
        sum(if(belongs AND sales_month = '2025-06-01', amount, 0))::DECIMAL(28, 4) AS ly
    FROM (
        SELECT *,
            if(c.aftersales_category = 'Unknown', is_blank, category = c.aftersales_category)
                AS belongs
        FROM priced_lines CROSS JOIN category_list AS c
        WHERE region = 'UK IR'
    )
    GROUP BY ALL
)
SELECT *, round(100000000 * (cy - ly) / nullif(10000 * ly, 0)) / 100 + 0.0 AS yoy_pct FROM sums
