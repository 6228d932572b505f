-- uses: ingest_insights, submitted_saves
SELECT dealer_code, reply_id, run_date, generated_at, summary
FROM ingest_insights AS i
WHERE NOT EXISTS (
    FROM submitted_saves AS s WHERE s.dealer_code = i.dealer_code AND received_at > generated_at
)
