-- Every search request with each record that it matches, or with nulls.
-- uses: current_saves
SELECT request_id, route_name, q.dealer_code, nullif(q.form_type, '') AS filter_form_type,
    nullif(q.visit_date, '') AS filter_visit_date, visit_id, save_seq, status, recommendation_id,
    form_data
FROM (SELECT DISTINCT * FROM api_requests) AS q
LEFT JOIN current_saves AS r
    ON route_name = source || '_search' AND r.dealer_code = q.dealer_code
    AND coalesce(q.form_type, '') IN ('', r.form_type)
    AND coalesce(q.visit_date, '') IN ('', r.visit_date)
WHERE route_name IN ('visit_search', 'capture_search')
