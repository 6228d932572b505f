-- uses: dealer_years, abc_segmentation
SELECT country, region, segment, aftersales_category, count(*) AS dealer_count,
    sum(sales)::VARCHAR::DOUBLE / count(*) AS avg_sales_per_dealer,
    median(units::DOUBLE) / 10000 AS median_sales_per_dealer,
    sum(customers) / count(*) AS avg_customers_per_dealer
FROM dealer_years
JOIN (SELECT dealer_code, segment FROM abc_segmentation) USING (dealer_code)
GROUP BY ALL
