-- Who has a profile, under which name, and with which blocks.
-- uses: kpi_rows
SELECT dealer_code, coalesce(a.dealer_name, r.dealer_name, '') AS dealer_name,
    DATE '2026-07-15' AS run_date, blocks
FROM (
    SELECT dealer_code, list(DISTINCT kpi ORDER BY kpi) AS blocks
    FROM kpi_rows WHERE dealer_code <> '' GROUP BY ALL
)
LEFT JOIN abc_segmentation AS a USING (dealer_code)
LEFT JOIN revenue_yoy AS r USING (dealer_code)
