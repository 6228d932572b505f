-- uses: search_matches
SELECT request_id, route_name, dealer_code,
    count(visit_id) OVER (PARTITION BY request_id) AS match_count,
    visit_id, save_seq, recommendation_id, form_data
FROM search_matches
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY visit_id) = 1
