-- The dealers whose purchases are watched, and whether those really dropped.
-- uses: priced_lines
WITH sums AS (
    SELECT dealer_code,
        count(DISTINCT sales_month) FILTER (sales_month < '2026-06-01') AS months,
        sum(purchase_units) FILTER (sales_month < '2026-06-01') AS history,
        sum(if(sales_month = '2026-06-01', purchase_units, 0)) AS june
    FROM priced_lines
    WHERE dealer_code IS NOT NULL AND invoice_date BETWEEN '2026-01-01' AND '2026-06-30'
    GROUP BY dealer_code
)
SELECT dealer_code, history / (10000 * months) AS baseline,
    100 * june * months < 85 * history AS dropped
FROM sums
WHERE months >= 4 AND history > 0
