-- uses: profile_outlines
SELECT dealer_code, p.dealer_name, run_date, a.country, segment, ytd_sales_eur, dealer_health_tag,
    sales_performance_tag, sales_growth_decline_pct, dealer_segment, purchase_risk_level,
    customer_growth_health_tag, m1_achv_pct, customer_count_trend, count(*) OVER () AS total_dealers
FROM profile_outlines AS p
LEFT JOIN abc_segmentation AS a USING (dealer_code)
LEFT JOIN revenue_yoy USING (dealer_code)
LEFT JOIN (SELECT DISTINCT ON (dealer_code) * FROM turnover_activity ORDER BY country DESC)
    USING (dealer_code)
LEFT JOIN (
    SELECT DISTINCT ON (dealer_code) * FROM customer_count_yoy
    ORDER BY country DESC, dealer_master_country DESC, dealer_city DESC, district_area DESC
) USING (dealer_code)
LEFT JOIN (SELECT DISTINCT dealer_code, m1_achv_pct FROM sales_vs_target) USING (dealer_code)
LEFT JOIN (SELECT DISTINCT dealer_code,
    customer_count_trend FROM customer_trend) USING (dealer_code)
