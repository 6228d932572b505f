-- uses: abc_segmentation
SELECT dealer_code, country, segment, ytd_sales_eur,
    CASE segment WHEN 'C' THEN 'High' WHEN 'A' THEN 'Positive' END AS alert_priority,
    rule_text AS talking_point
FROM abc_segmentation
LEFT JOIN kpi_rules ON rule_code = 'segment_' || lower(segment)
