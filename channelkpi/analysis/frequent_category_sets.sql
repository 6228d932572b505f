-- uses: priced_lines
WITH RECURSIVE items AS (
    SELECT DISTINCT country, dealer_code, invoice_number, category_alias, category_order,
        count(DISTINCT (dealer_code, invoice_number)) OVER (PARTITION BY country) AS total
    FROM priced_lines JOIN category_list AS c ON c.aftersales_category = category
    WHERE in_last_year AND country IS NOT NULL AND dealer_code IS NOT NULL
        AND invoice_number IS NOT NULL
), held AS (
    SELECT country, dealer_code, invoice_number, total, category_alias AS category_set,
        category_order AS highest, 1 AS set_size,
        count(*) OVER (PARTITION BY country, category_alias) AS basket_count
    FROM items
    QUALIFY basket_count >= 10 AND 200 * basket_count >= total
    UNION ALL
    SELECT country, dealer_code, invoice_number, total, category_set || '+' || category_alias,
        category_order, set_size + 1,
        count(*) OVER (PARTITION BY country, category_set, category_alias) AS holders
    FROM held JOIN items USING (country, dealer_code, invoice_number, total)
    WHERE category_order > highest
    QUALIFY holders >= 10 AND 200 * holders >= total
)
SELECT DISTINCT country, category_set, set_size, basket_count,
    100 * basket_count / total AS support_pct
FROM held
