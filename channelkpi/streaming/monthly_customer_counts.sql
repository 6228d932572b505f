-- What the stream of customer counts holds once it has seen all lines.
-- uses: priced_lines
SELECT dealer_code, sales_month, count(DISTINCT customer_code) AS customer_count,
    count(DISTINCT customer_code) FILTER (sales_month = first_month) AS new_customers,
    count(DISTINCT invoice_number) AS invoice_count
FROM (
    SELECT *, min(sales_month) OVER (PARTITION BY dealer_code, customer_code) AS first_month
    FROM priced_lines WHERE dealer_code IS NOT NULL AND invoice_date IS NOT NULL
)
GROUP BY ALL
