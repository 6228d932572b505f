-- The customers of the first quarter, and whether they really lapsed in the second.
SELECT dealer_code, customer_code,
    count(DISTINCT invoice_date) FILTER (invoice_date < '2026-04-01')::INT AS buying_days,
    max(invoice_date) < '2026-04-01' AS lapsed
FROM sellout_lines
WHERE dealer_code IS NOT NULL AND customer_code NOT IN ('', 'CASH')
    AND invoice_date BETWEEN '2026-01-01' AND '2026-06-30'
GROUP BY ALL
HAVING buying_days > 0
