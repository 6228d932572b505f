-- uses: profile_outlines, invalidate_insights
SELECT dealer_code, request_count,
    CASE WHEN run_date IS NULL THEN 'unknown_dealer' WHEN reply_id IS NULL THEN 'stale'
        ELSE 'cached' END AS outcome,
    run_date, reply_id, generated_at, summary, top_issues, pitch, last_visit_meta
FROM (
    SELECT dealer_code, count(DISTINCT request_id) AS request_count
    FROM api_requests WHERE route_name = 'insights' GROUP BY dealer_code
)
LEFT JOIN profile_outlines USING (dealer_code)
LEFT JOIN (FROM ingest_insights SEMI JOIN invalidate_insights USING (reply_id))
    USING (dealer_code, run_date)
