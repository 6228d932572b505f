-- A year of sales and customers per dealer, country, region and category.
-- uses: priced_lines
SELECT country, region, category AS aftersales_category, dealer_code, sum(amount) AS sales,
    sum(units) AS units, count(DISTINCT customer_code) AS customers
FROM priced_lines
WHERE in_last_year AND dealer_code IS NOT NULL
GROUP BY ALL
