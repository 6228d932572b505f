-- uses: submitted_captures, priced_lines
WITH visits AS (
    SELECT dealer_code, visit_id, TRY_CAST(visit_date AS DATE) AS visit_day
    FROM submitted_captures
    WHERE regexp_full_match(visit_date, '\d{4}-\d\d-\d\d') AND year(visit_day) > 0
), spans AS (
    SELECT dealer_code, visit_id, visit_day,
        sum(if(visit_day - invoice_date BETWEEN 1 AND 28, amount, 0))::DECIMAL(28, 4)
            AS sales_before,
        sum(if(invoice_date - visit_day BETWEEN 1 AND 28, amount, 0))::DECIMAL(28, 4) AS sales_after
    FROM visits LEFT JOIN priced_lines USING (dealer_code)
    GROUP BY ALL
)
SELECT *,
    if(
        sales_before > 0,
        100 * (sales_after - sales_before)::VARCHAR::DOUBLE / sales_before::VARCHAR::DOUBLE, NULL
    ) AS change_pct,
    (visit_day + 28 <= (SELECT max(invoice_date) FROM sellout_lines)) IS TRUE AS span_complete
FROM spans
