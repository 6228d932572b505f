-- uses: priced_lines
SELECT dealer_code, sales_month, category AS aftersales_category,
    sum(amount)::DECIMAL(28, 4) AS sales_amount, sum(purchase)::DECIMAL(28, 4) AS purchase_amount,
    count(*) AS line_count, count(DISTINCT invoice_number) AS invoice_count,
    count(DISTINCT customer_code) AS customer_count
FROM priced_lines
GROUP BY ALL
