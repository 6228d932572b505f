-- uses: priced_lines
WITH RECURSIVE sold AS (
    SELECT dealer_code, category, date_diff('month', sales_month, DATE '2026-06-01') AS age,
        sum(amount)::VARCHAR::DOUBLE AS x
    FROM priced_lines
    WHERE dealer_code IS NOT NULL AND invoice_date < '2026-07-01'
    GROUP BY ALL
), states AS (
    SELECT dealer_code, category, max(age) AS age, 1 AS months, arg_max(x, age) AS height,
        0::DOUBLE AS slope
    FROM sold GROUP BY dealer_code, category
    UNION ALL
    SELECT s.dealer_code, s.category, s.age - 1, months + 1,
        0.5 * coalesce(x, 0) + 0.5 * (height + slope) AS new_height,
        0.25 * (new_height - height) + 0.75 * slope
    FROM states AS s
    LEFT JOIN sold
        ON sold.dealer_code = s.dealer_code AND sold.category = s.category AND sold.age = s.age - 1
    WHERE s.age > 0
)
SELECT dealer_code, category AS aftersales_category, months AS month_count, height AS sales_level,
    slope AS sales_trend, height + slope AS next_month_sales
FROM states WHERE age = 0
