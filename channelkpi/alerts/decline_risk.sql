-- uses: category_steps, mom_decline
SELECT dealer_code, aftersales_category,
    (COLUMNS('^(m\d)$')::BIGINT * 0.0001)::DECIMAL(28, 4) AS '\1_sales',
    declining_steps,
    mean_drop::VARCHAR::DOUBLE AS avg_decline_pct,
    if(mean_drop > 25, 'high', if(mean_drop < 10, 'low', 'moderate')) AS risk_level,
    mean_drop > 30 AS critical_decline,
    (count(*) OVER (PARTITION BY dealer_code))::INT AS declining_categories,
    declining_categories > 3 AS broad_decline
FROM category_steps
WHERE declining_steps >= 2 AND dealer_code IN (SELECT dealer_code FROM mom_decline)
