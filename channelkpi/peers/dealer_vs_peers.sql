-- uses: match_benchmark, dealer_years
SELECT dealer_code, aftersales_category, benchmark_type, avg_sales_per_dealer,
    coalesce(sales, 0)::DECIMAL(28, 4) AS dealer_sales,
    if(avg_sales_per_dealer > 0, 100 * dealer_sales::VARCHAR::DOUBLE / avg_sales_per_dealer, NULL)
        AS pct_of_peers,
    dealer_sales < avg_sales_per_dealer::DECIMAL(28, 2) AS below_peers
FROM match_benchmark
LEFT JOIN (SELECT dealer_code, aftersales_category,
    sum(sales) AS sales FROM dealer_years GROUP BY ALL)
    USING (dealer_code, aftersales_category)
WHERE avg_sales_per_dealer IS NOT NULL
