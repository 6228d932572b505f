-- uses: priced_lines, dealer_places
WITH months AS (
    SELECT dealer_code,
        count(DISTINCT customer_code) FILTER (sales_month = '2026-03-01')::HUGEINT AS m4,
        count(DISTINCT customer_code) FILTER (sales_month = '2026-04-01')::HUGEINT AS m3,
        count(DISTINCT customer_code) FILTER (sales_month = '2026-05-01')::HUGEINT AS m2,
        count(DISTINCT customer_code) FILTER (sales_month = '2026-06-01')::HUGEINT AS m1
    FROM priced_lines
    WHERE invoice_date BETWEEN '2026-03-01' AND '2026-06-30'
    GROUP BY dealer_code
), steps AS (
    SELECT *,
        greatest(m4 - m3, 0) AS fall_1, greatest(m4, 1) AS base_1,
        greatest(m3 - m2, 0) AS fall_2, greatest(m3, 1) AS base_2,
        greatest(m2 - m1, 0) AS fall_3, greatest(m2, 1) AS base_3,
        sign(fall_1) + sign(fall_2) + sign(fall_3) AS falls,
        fall_1 * base_2 * base_3 + base_1 * fall_2 * base_3 + base_1 * base_2 * fall_3 AS above,
        falls * base_1 * base_2 * base_3 AS below
    FROM months
)
SELECT dealer_code,
    concat_ws(', ', m3, m2, m1) AS customer_count_last_3_months,
    if(
        falls >= 2,
        concat('Declining: ', ((20000 * above + below) // (2 * below))::BIGINT * 0.01, '%'),
        'Stable'
    ) AS customer_count_trend,
    dealer_places.* EXCLUDE (dealer_code)
FROM steps
JOIN dealer_places USING (dealer_code)
WHERE region = 'UK IR'
