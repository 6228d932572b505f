-- uses: priced_lines
WITH sold AS (
    SELECT country, dealer_code, category AS aftersales_category, sum(units) AS units
    FROM priced_lines
    WHERE in_last_year AND region = 'UK IR' AND country IS NOT NULL AND dealer_code IS NOT NULL
        AND category IN (SELECT aftersales_category FROM category_list)
    GROUP BY ALL
), grid AS (
    SELECT *, coalesce(units, 0) AS own,
        sum(units) OVER (PARTITION BY country, dealer_code) AS own_total,
        coalesce(sum(units) OVER (PARTITION BY country, aftersales_category), 0) AS pooled,
        sum(units) OVER (PARTITION BY country) AS pooled_total
    FROM (SELECT DISTINCT country, dealer_code FROM sold)
    CROSS JOIN category_list
    LEFT JOIN sold USING (country, dealer_code, aftersales_category)
)
SELECT country, dealer_code, aftersales_category, category_alias,
    round(10000 * own / nullif(own_total, 0)) / 100 + 0.0 AS dealer_mix_pct,
    round(10000 * pooled / nullif(pooled_total, 0)) / 100 + 0.0 AS country_benchmark_mix_pct,
    round(
        10000 * (pooled * own_total - own * pooled_total) / nullif(pooled_total * own_total, 0)
    ) / 100 + 0.0 AS gap_pct
FROM grid
