-- The republished declines and customer trends once the stream has seen all lines.
-- uses: mom_decline, customer_trend
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
    categories_with_decline_pct, customer_count_last_3_months, customer_count_trend
FROM mom_decline
LEFT JOIN (
    SELECT DISTINCT dealer_code, customer_count_last_3_months,
        customer_count_trend FROM customer_trend
) USING (dealer_code)
