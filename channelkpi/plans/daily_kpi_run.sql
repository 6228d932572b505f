-- uses: kpi_rows, run_snapshot, report_lines, profile_outlines
SELECT dataset, count(kpi) AS row_count, count(DISTINCT nullif(dealer_code, '')) AS dealer_count
FROM unnest([
    'abc_segmentation', 'mom_decline', 'category_yoy', 'revenue_yoy', 'customer_trend',
    'customer_count_yoy', 'turnover_activity', 'sales_vs_target', 'purchase_vs_target',
    'basket_gaps', 'category_mix'
]) AS kpis (dataset)
LEFT JOIN kpi_rows ON kpi = dataset
GROUP BY dataset
UNION ALL SELECT 'run_snapshot', count(*), NULL FROM run_snapshot
UNION ALL SELECT 'report_lines', count(*), NULL FROM report_lines
UNION ALL SELECT 'dealer_profiles', count(*), count(*) FROM profile_outlines
