-- uses: dealer_years
SELECT country, region, aftersales_category, count(*) AS dealer_count,
    sum(sales)::VARCHAR::DOUBLE / count(*) AS avg_sales_per_dealer,
    median(units::DOUBLE) / 10000 AS median_sales_per_dealer,
    sum(customers) / count(*) AS avg_customers_per_dealer
FROM dealer_years
GROUP BY ALL
