-- uses: search_matches
SELECT DISTINCT route_name, dealer_code, filter_form_type, filter_visit_date, visit_id,
    row_number() OVER (PARTITION BY request_id ORDER BY visit_id) AS list_rank, save_seq, status
FROM search_matches
WHERE visit_id IS NOT NULL
