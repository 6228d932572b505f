-- uses: parsed_replies, capture_upserts
SELECT reply_id, r.dealer_code, run_date, count(visit_id) AS citing_captures,
    count(*) FILTER (c.status = 'submitted') AS submitted_captures,
    arg_min(visit_id, save_seq) FILTER (c.status = 'submitted') AS first_visit_id,
    arg_min(received_at, save_seq) FILTER (c.status = 'submitted') AS submitted_at
FROM parsed_replies AS r
LEFT JOIN capture_upserts AS c
    ON c.dealer_code = r.dealer_code AND recommendation_id = reply_id::VARCHAR
WHERE r.status = 'accepted'
GROUP BY ALL
