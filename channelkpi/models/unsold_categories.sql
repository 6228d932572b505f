-- The categories that a dealer had not sold before April, and whether it has since.
-- uses: priced_lines
WITH offered AS (
    SELECT aftersales_category FROM category_list WHERE aftersales_category <> 'Unknown'
), firsts AS (
    SELECT dealer_code, aftersales_category, min(invoice_date) AS first_sale
    FROM priced_lines JOIN offered USING (aftersales_category)
    WHERE dealer_code IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT dealer_code, aftersales_category, first_sale IS NOT NULL AS taken_up
FROM (SELECT DISTINCT dealer_code FROM firsts WHERE first_sale < '2026-04-01')
CROSS JOIN offered
LEFT JOIN firsts USING (dealer_code, aftersales_category)
WHERE first_sale IS NULL OR first_sale >= '2026-04-01'
