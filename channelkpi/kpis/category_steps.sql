-- Four months of sales per dealer and category, with the mean drop over a common denominator.
-- uses: priced_lines
WITH months AS (
    SELECT dealer_code, category,
        coalesce(sum(units) FILTER (sales_month = '2026-03-01'), 0) AS m4,
        coalesce(sum(units) FILTER (sales_month = '2026-04-01'), 0) AS m3,
        coalesce(sum(units) FILTER (sales_month = '2026-05-01'), 0) AS m2,
        coalesce(sum(units) FILTER (sales_month = '2026-06-01'), 0) AS m1
    FROM priced_lines
    WHERE category IN (SELECT aftersales_category FROM category_list)
    GROUP BY ALL
), steps AS (
    SELECT *,
        if(m4 > 0 AND m3 < m4, m4 - m3, 0) AS fall_1, greatest(m4, 1) AS base_1,
        if(m3 > 0 AND m2 < m3, m3 - m2, 0) AS fall_2, greatest(m3, 1) AS base_2,
        if(m2 > 0 AND m1 < m2, m2 - m1, 0) AS fall_3, greatest(m2, 1) AS base_3,
        (sign(fall_1) + sign(fall_2) + sign(fall_3))::INT AS declining_steps,
        fall_1 * base_2 * base_3 + base_1 * fall_2 * base_3 + base_1 * base_2 * fall_3 AS above,
        declining_steps * base_1 * base_2 * base_3 AS below
    FROM months
)
SELECT dealer_code, category AS aftersales_category, m4, m3, m2, m1, declining_steps,
    if(declining_steps >= 2, ((20000 * above + below) // (2 * below))::BIGINT * 0.01, NULL)
        AS mean_drop
FROM steps
