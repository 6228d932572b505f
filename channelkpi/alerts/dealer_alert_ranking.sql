-- uses: abc_segmentation, decline_risk, turnover_recency_flag, target_trend_flags
WITH raised (dealer_code, alert) AS (
    SELECT dealer_code, 'broad_decline' FROM decline_risk WHERE broad_decline
    UNION SELECT dealer_code, 'critical_decline' FROM decline_risk WHERE critical_decline
    UNION SELECT dealer_code, 'gone_quiet' FROM turnover_recency_flag WHERE flagged
    UNION SELECT dealer_code, measure || '_critical' FROM target_trend_flags WHERE critical_under
    UNION SELECT dealer_code, measure || '_sustained' FROM target_trend_flags WHERE sustained_under
    UNION SELECT dealer_code, 'segment_c' FROM abc_segmentation WHERE segment = 'C'
)
SELECT dealer_code, country, ytd_sales_eur, coalesce(found, []) AS alerts,
    len(alerts)::INT AS alert_count,
    row_number() OVER (PARTITION BY country ORDER BY alert_count DESC, ytd_sales_eur DESC,
        dealer_code)
        AS country_rank
FROM abc_segmentation
LEFT JOIN (SELECT dealer_code, list(alert ORDER BY alert) AS found FROM raised GROUP BY ALL)
    USING (dealer_code)
