-- uses: priced_lines, registered_dealers
WITH used AS (
    FROM priced_lines
    WHERE in_last_year AND region = 'UK IR' AND country IS NOT NULL AND dealer_code IS NOT NULL
        AND invoice_number IS NOT NULL
            AND category IN (SELECT aftersales_category FROM category_list)
), items AS (
    SELECT DISTINCT country, dealer_code, invoice_number, category FROM used
), dealer_pairs AS (
    SELECT country, dealer_code, a.category AS x, b.category AS y, count(*) AS baskets
    FROM items AS a JOIN items AS b USING (country, dealer_code, invoice_number)
    GROUP BY ALL
), country_pairs AS (
    SELECT country, x, y, sum(baskets) AS baskets FROM dealer_pairs GROUP BY ALL
), compared AS (
    SELECT country, dealer_code, x, y, ca, cj, da, coalesce(baskets, 0) AS dj
    FROM (SELECT country, dealer_code, x, baskets AS da FROM dealer_pairs WHERE x = y)
    JOIN (SELECT country, x, baskets AS ca FROM country_pairs WHERE x = y) USING (country, x)
    JOIN (SELECT country, x, y, baskets AS cj FROM country_pairs WHERE x <> y) USING (country, x)
    LEFT JOIN dealer_pairs USING (country, dealer_code, x, y)
), places AS (
    SELECT country, dealer_code, max(dealer_city) AS dealer_city,
        max(district_area) AS district_area, max(region) AS region
    FROM used GROUP BY ALL
)
SELECT country, dealer_code, dealer_name AS dealer_master_name, dealer_city, district_area, region,
    x AS antecedent_category, y AS below_benchmark_category,
    round(10000 * cj / ca) / 100 AS country_confidence_pct,
    round(10000 * dj / da) / 100 AS dealer_confidence_pct,
    round(10000 * (cj * da - dj * ca) / (ca * da)) / 100 AS confidence_gap_pct,
    ca::BIGINT AS country_antecedent_baskets, cj::BIGINT AS country_joint_baskets,
    da AS dealer_antecedent_baskets, dj AS dealer_joint_baskets,
    DATE '2025-07-01' AS analysis_period_start, DATE '2026-07-01' AS analysis_period_end_exclusive
FROM compared
JOIN places USING (country, dealer_code)
LEFT JOIN (SELECT dealer_code, dealer_name FROM registered_dealers) USING (dealer_code)
WHERE cj * da > dj * ca
