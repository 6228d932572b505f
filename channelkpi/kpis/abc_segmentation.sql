-- uses: registered_dealers
SELECT dealer_code, dealer_name, region, country, dealer_city,
    round(sales)::BIGINT AS ytd_sales_eur,
    (ntile(3) OVER (ORDER BY sales DESC, dealer_code))::INT AS quantile,
    ['A', 'B', 'C'][quantile] AS segment
FROM (
    SELECT dealer_code, max(sales_actual_ytd) AS sales
    FROM dealer_months WHERE cal_year = 2026 GROUP BY dealer_code
)
JOIN registered_dealers USING (dealer_code)
WHERE sales IS NOT NULL AND region = 'UK IR'
