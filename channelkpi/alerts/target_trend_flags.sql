-- uses: both_targets
SELECT DISTINCT measure, dealer_code, m3_achv_pct, m2_achv_pct, m1_achv_pct,
    (m1_achv_pct > m2_achv_pct AND m2_achv_pct > m3_achv_pct) IS TRUE AS improving,
    (m1_achv_pct < m2_achv_pct AND m2_achv_pct < m3_achv_pct) IS TRUE AS declining,
    (m1_achv_pct >= 100 AND m2_achv_pct >= 100 AND m3_achv_pct >= 100) IS TRUE AS always_over,
    (m1_achv_pct < 100 AND m2_achv_pct < 100 AND m3_achv_pct < 100) IS TRUE AS sustained_under,
    (m1_achv_pct < 80) IS TRUE AS critical_under,
    if(sustained_under OR critical_under, 'High', NULL) AS alert_priority
FROM both_targets
WHERE dealer_code IS NOT NULL
