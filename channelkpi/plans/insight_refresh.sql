-- uses: profile_outlines, parsed_replies, submitted_saves
WITH stored AS (
    FROM (
        SELECT DISTINCT ON (dealer_code) * FROM parsed_replies
        WHERE status = 'accepted' AND replied_at < '2026-07-15 12:00:00'
        ORDER BY reply_id DESC
    ) AS r
    WHERE NOT EXISTS (
        FROM submitted_saves AS s
        WHERE s.dealer_code = r.dealer_code AND received_at > replied_at
            AND received_at < '2026-07-15 12:00:00'
    )
), answers AS (
    SELECT dealer_code, max(reply_id) FILTER (status = 'accepted') AS accepted_id, count(*) AS given
    FROM parsed_replies
    WHERE run_date = '2026-07-15' AND replied_at >= '2026-07-15 12:00:00'
    GROUP BY dealer_code
)
SELECT dealer_code,
    CASE
        WHEN stored.run_date = p.run_date THEN 'cached'
        WHEN accepted_id IS NOT NULL THEN 'generated'
        WHEN given > 0 THEN 'failed'
        ELSE 'pending'
    END AS outcome,
    if(outcome = 'generated', accepted_id, stored.reply_id) AS reply_id,
    if(outcome = 'generated', p.run_date, stored.run_date) AS insight_run_date
FROM profile_outlines AS p
LEFT JOIN stored USING (dealer_code)
LEFT JOIN answers USING (dealer_code)
