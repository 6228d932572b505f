-- uses: parsed_saves
WITH cycles (cycle_no, begins, ends) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2026-01-01'),
        (2, TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-15 12:00:00'),
        (3, TIMESTAMP '2026-07-15 12:00:00', TIMESTAMP 'infinity')
), records AS (
    FROM cycles JOIN parsed_saves ON received_at < ends AND outcome = 'accepted'
    QUALIFY save_seq = max(save_seq) OVER (PARTITION BY cycle_no, source, dealer_code, visit_id)
)
SELECT DISTINCT ON (request_id) request_id, c.cycle_no, route_name, q.dealer_code, visit_id,
    save_seq, status, recommendation_id, form_data
FROM api_requests AS q
JOIN cycles AS c ON requested_at >= c.begins AND requested_at < c.ends
LEFT JOIN records AS r
    ON r.cycle_no = c.cycle_no AND r.dealer_code = q.dealer_code
    AND coalesce(q.form_type, '') IN ('', r.form_type)
    AND (
        route_name = source || '_draft' AND status = 'draft'
        OR route_name = source || '_search' AND coalesce(q.visit_date, '') IN ('', r.visit_date)
    )
WHERE route_name IN ('visit_draft', 'capture_draft', 'visit_search', 'capture_search')
ORDER BY if(ends_with(route_name, 'draft'), updated_at, NULL) DESC, visit_id
