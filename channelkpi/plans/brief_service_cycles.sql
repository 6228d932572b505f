-- The store is followed through both cycles for each dealer: what it holds at the start, what
-- survives a cycle's submissions, and what a miss puts in its place.
-- uses: profile_outlines, parsed_saves, parsed_replies, submitted_saves
WITH RECURSIVE cycles (cycle_no, begins, ends) AS (
    VALUES (0, TIMESTAMP '-infinity', TIMESTAMP '2026-07-15 12:00:00'),
        (1, TIMESTAMP '2026-07-15 12:00:00', TIMESTAMP '2026-07-15 15:00:00'),
        (2, TIMESTAMP '2026-07-15 15:00:00', TIMESTAMP 'infinity')
), last_visits AS (
    SELECT DISTINCT ON (cycle_no, dealer_code) cycle_no, dealer_code, {
        'visit_date': visit_date,
        'overall_status': form_strings['overall_status'],
        'biggest_challenge': form_strings['biggest_challenge'],
        'biggest_opportunity': form_strings['biggest_opportunity'],
        'contact_met': form_strings['contact_met']
    } AS last_visit_meta
    FROM (
        FROM cycles
        JOIN parsed_saves ON received_at < ends AND outcome = 'accepted' AND source = 'capture'
        QUALIFY save_seq = max(save_seq) OVER (PARTITION BY cycle_no, dealer_code, visit_id)
    )
    WHERE status = 'submitted'
    ORDER BY coalesce(visit_date, '') DESC, visit_id
), briefs AS (
    SELECT c.cycle_no, r.dealer_code, reply_id, run_date,
        struct_pack(reply_id, run_date, summary, last_visit_meta) AS brief,
        EXISTS (
            FROM submitted_saves AS s
            WHERE s.dealer_code = r.dealer_code AND received_at > replied_at AND received_at < ends
        ) AS outdated
    FROM parsed_replies AS r
    JOIN cycles AS c ON replied_at >= begins AND replied_at < ends
    LEFT JOIN last_visits AS v ON v.cycle_no = c.cycle_no AND v.dealer_code = r.dealer_code
    WHERE status = 'accepted'
), events AS MATERIALIZED (
    SELECT cycle_no, d.dealer_code, p.run_date,
        EXISTS (
            FROM submitted_saves AS s
            WHERE s.dealer_code = d.dealer_code AND received_at >= begins AND received_at < ends
        ) AS submitted,
        (
            SELECT count(DISTINCT request_id) FROM api_requests AS q
            WHERE q.dealer_code = d.dealer_code AND route_name = 'insights'
                AND requested_at >= begins AND requested_at < ends
        ) AS request_count,
        (
            SELECT arg_max_null(if(outdated, NULL, brief), reply_id) FROM briefs AS b
            WHERE b.dealer_code = d.dealer_code AND b.cycle_no = c.cycle_no
                AND (c.cycle_no = 0 OR b.run_date = p.run_date AND NOT outdated)
        ) AS answer
    FROM (SELECT dealer_code FROM api_requests UNION SELECT dealer_code FROM model_replies) AS d
    CROSS JOIN cycles AS c
    LEFT JOIN profile_outlines AS p ON p.dealer_code = d.dealer_code
), steps AS (
    SELECT cycle_no, dealer_code, request_count, NULL::BIGINT AS voided_reply_id,
        NULL::VARCHAR AS outcome, answer AS stored
    FROM events WHERE cycle_no = 0
    UNION ALL
    SELECT e.cycle_no, e.dealer_code, e.request_count, if(submitted, stored.reply_id, NULL),
        CASE
            WHEN e.request_count = 0 THEN 'not_requested'
            WHEN e.run_date IS NULL THEN 'unknown_dealer'
            WHEN NOT submitted AND stored.run_date = e.run_date THEN 'cached'
            WHEN answer IS NOT NULL THEN 'generated'
            ELSE 'failed'
        END AS result,
        if(result = 'generated', answer, if(submitted, NULL, stored))
    FROM steps AS s
    JOIN events AS e ON e.dealer_code = s.dealer_code AND e.cycle_no = s.cycle_no + 1
)
SELECT * EXCLUDE (stored, served), served.reply_id, served.summary, served.last_visit_meta
FROM (SELECT *, if(outcome IN ('cached', 'generated'), stored, NULL) AS served FROM steps)
WHERE cycle_no > 0 AND (request_count > 0 OR voided_reply_id IS NOT NULL)
