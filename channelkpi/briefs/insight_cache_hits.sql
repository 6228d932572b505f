-- uses: parsed_replies, submitted_saves
WITH met AS (
    SELECT DISTINCT ON (request_id) request_id, q.dealer_code, requested_at, reply_id, replied_at,
        run_date,
        list_max([
            day FOR day IN [requested_at::DATE - back FOR back IN [0, 1, 2, 3]]
            IF isodow(day) <= 5 AND day + TIME '07:00:00' <= requested_at
        ]) AS current_run_date
    FROM api_requests AS q
    LEFT JOIN parsed_replies AS r
        ON r.dealer_code = q.dealer_code AND status = 'accepted' AND replied_at <= requested_at
    WHERE route_name = 'insights'
    ORDER BY reply_id DESC
)
SELECT request_id, dealer_code, current_run_date, reply_id,
    CASE
        WHEN reply_id IS NULL THEN 'missing'
        WHEN EXISTS (
            FROM submitted_saves AS s
            WHERE s.dealer_code = met.dealer_code AND received_at > replied_at
                AND received_at <= requested_at
        ) THEN 'invalidated'
        WHEN run_date <> current_run_date THEN 'other_run'
        ELSE 'hit'
    END AS outcome
FROM met
