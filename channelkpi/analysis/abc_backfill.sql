-- uses: registered_dealers
WITH booked AS (
    FROM dealer_months
    WHERE dealer_code IS NOT NULL AND sales_actual_ytd IS NOT NULL AND cal_month BETWEEN 1 AND 12
), peaks AS (
    SELECT dealer_code, m.cal_year, m.cal_month, region, max(sales_actual_ytd) AS ytd_sales
    FROM (SELECT DISTINCT cal_year, cal_month FROM booked) AS m
    JOIN booked AS b ON b.cal_year = m.cal_year AND b.cal_month <= m.cal_month
    JOIN registered_dealers USING (dealer_code)
    WHERE region IS NOT NULL
    GROUP BY ALL
), tiers AS (
    SELECT *, ['A', 'B', 'C'][
        ntile(3) OVER (PARTITION BY cal_year, cal_month, region ORDER BY ytd_sales DESC,
            dealer_code)
    ] AS segment
    FROM peaks
)
SELECT t.*, earlier.segment AS previous_segment
FROM tiers AS t
LEFT JOIN tiers AS earlier
    ON earlier.dealer_code = t.dealer_code
    AND 12 * earlier.cal_year + earlier.cal_month + 1 = 12 * t.cal_year + t.cal_month
