-- What the stream of target progress holds once it has seen all lines.
-- uses: priced_lines
WITH running AS (
    SELECT *, year(invoice_date) AS cal_year, month(invoice_date) AS cal_month,
        sum(amount) OVER (PARTITION BY dealer_code, sales_month ORDER BY invoice_date) AS so_far
    FROM priced_lines WHERE dealer_code IS NOT NULL AND invoice_date IS NOT NULL
), targets AS (
    SELECT dealer_code, cal_year, cal_month, max(sales_target_mtd) AS sales_target
    FROM dealer_months GROUP BY ALL
)
SELECT dealer_code, sales_month, sum(amount)::DECIMAL(28, 4) AS sales_amount, sales_target,
    round(1000 * sum(units) / nullif(10000 * sales_target::DECIMAL(28, 4), 0)) / 10 + 0.0
        AS achv_pct,
    min(invoice_date) FILTER (sales_target > 0 AND so_far >= sales_target) AS reached_on
FROM running LEFT JOIN targets USING (dealer_code, cal_year, cal_month)
GROUP BY dealer_code, sales_month, sales_target
