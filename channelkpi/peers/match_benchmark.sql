-- uses: abc_segmentation, benchmark_by_category
WITH dealers AS (
    SELECT dealer_code, country, segment,
        CASE
            WHEN country = '' THEN 'none'
            WHEN EXISTS (
                FROM segment_benchmarks AS b WHERE b.country = d.country AND b.segment = d.segment
            ) THEN 'market+segment'
            WHEN country IN (SELECT country FROM market_benchmarks) THEN 'market_only'
            ELSE 'none'
        END AS benchmark_type
    FROM abc_segmentation AS d
)
SELECT d.*, aftersales_category, avg_sales_per_dealer, median_sales_per_dealer,
    avg_customers_per_dealer
FROM dealers AS d
LEFT JOIN benchmark_by_category AS b
    ON b.benchmark_type = d.benchmark_type AND b.country = d.country
    AND (d.benchmark_type = 'market_only' OR b.segment = d.segment)
