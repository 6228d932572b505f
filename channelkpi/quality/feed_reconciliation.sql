-- uses: priced_lines
WITH invoiced AS (
    SELECT dealer_code, year(invoice_date)::INT AS cal_year, month(invoice_date)::INT AS cal_month,
        sum(amount)::DECIMAL(28, 4) AS line_sales
    FROM priced_lines GROUP BY ALL
), booked AS (
    SELECT dealer_code, cal_year, cal_month, max(sales_actual_mtd) AS feed_sales,
        count(*) AS entries
    FROM dealer_months WHERE sales_actual_mtd IS NOT NULL GROUP BY ALL
)
SELECT dealer_code, cal_year, cal_month, line_sales, feed_sales, coalesce(entries, 0) AS feed_rows,
    (feed_sales - line_sales)::DECIMAL(28, 4) AS difference,
    CASE
        WHEN feed_sales IS NULL THEN 'lines_only'
        WHEN line_sales IS NULL THEN 'feed_only'
        WHEN 20 * abs(difference) <= abs(line_sales) THEN 'close'
        ELSE 'differs'
    END AS status
FROM invoiced FULL JOIN booked USING (dealer_code, cal_year, cal_month)
WHERE dealer_code IS NOT NULL AND cal_year IS NOT NULL AND cal_month IS NOT NULL
