-- The dealer of every row of every KPI.
-- uses: abc_segmentation, mom_decline, category_yoy, revenue_yoy, customer_trend
-- uses: customer_count_yoy, turnover_activity, sales_vs_target, purchase_vs_target
-- uses: basket_gaps, category_mix
SELECT 'abc_segmentation' AS kpi, dealer_code FROM abc_segmentation
UNION ALL SELECT 'mom_decline', dealer_code FROM mom_decline
UNION ALL SELECT 'category_yoy', dealer_code FROM category_yoy
UNION ALL SELECT 'revenue_yoy', dealer_code FROM revenue_yoy
UNION ALL SELECT 'customer_trend', dealer_code FROM customer_trend
UNION ALL SELECT 'customer_count_yoy', dealer_code FROM customer_count_yoy
UNION ALL SELECT 'turnover_activity', dealer_code FROM turnover_activity
UNION ALL SELECT 'sales_vs_target', dealer_code FROM sales_vs_target
UNION ALL SELECT 'purchase_vs_target', dealer_code FROM purchase_vs_target
UNION ALL SELECT 'basket_gaps', dealer_code FROM basket_gaps
UNION ALL SELECT 'category_mix', dealer_code FROM category_mix
