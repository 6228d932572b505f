-- uses: profile_outlines, invalidate_insights
SELECT dealer_code, p.run_date,
    if(loaded.reply_id IS NULL, 'missing', if(kept.reply_id IS NULL, 'invalidated', 'other_run'))
        AS reason,
    loaded.run_date AS insight_run_date
FROM profile_outlines AS p
LEFT JOIN ingest_insights AS loaded USING (dealer_code)
LEFT JOIN invalidate_insights AS kept USING (dealer_code)
WHERE kept.run_date IS DISTINCT FROM p.run_date
