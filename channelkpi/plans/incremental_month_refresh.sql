-- uses: priced_lines
SELECT dealer_code, sales_month, category AS aftersales_category,
    if(bool_or(earlier), 'restated', 'inserted') AS change_kind,
    count(*) FILTER (NOT earlier) AS lines_added,
    sum(amount) FILTER (earlier)::DECIMAL(28, 4) AS sales_before,
    sum(amount)::DECIMAL(28, 4) AS sales_after,
    if(bool_or(earlier), count(DISTINCT customer_code) FILTER (earlier), NULL) AS customers_before,
    count(DISTINCT customer_code) AS customers_after
FROM (SELECT *, loaded_at < '2026-07-01' AS earlier FROM priced_lines)
GROUP BY ALL
HAVING lines_added > 0
