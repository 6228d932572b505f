-- uses: current_saves
SELECT DISTINCT ON (request_id)
    request_id, route_name, q.dealer_code, visit_id, save_seq, r.form_type, updated_at, form_data
FROM api_requests AS q
LEFT JOIN current_saves AS r
    ON route_name = source || '_draft' AND r.dealer_code = q.dealer_code AND status = 'draft'
    AND coalesce(q.form_type, '') IN ('', r.form_type)
WHERE route_name IN ('visit_draft', 'capture_draft')
ORDER BY updated_at DESC, visit_id
