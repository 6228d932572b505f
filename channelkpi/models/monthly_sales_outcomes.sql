-- The dealers whose sales are forecast, with what they really sold.
-- uses: priced_lines
SELECT dealer_code,
    sum(if(sales_month = '2026-05-01', amount, 0))::DECIMAL(28, 4) AS previous_sales,
    sum(if(sales_month = '2026-06-01', amount, 0))::DECIMAL(28, 4) AS actual_sales
FROM priced_lines
WHERE dealer_code IS NOT NULL
GROUP BY dealer_code
HAVING bool_or(invoice_date BETWEEN '2025-12-01' AND '2026-05-31')
