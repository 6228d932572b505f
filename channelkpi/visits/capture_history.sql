-- uses: parsed_saves
SELECT save_seq, dealer_code, visit_id, (row_number() OVER versions)::INT AS version_no, status,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
    (status = 'draft' AND lag(status) OVER versions = 'submitted') IS TRUE AS reopened
FROM parsed_saves
WHERE source = 'capture' AND outcome = 'accepted'
WINDOW versions AS (PARTITION BY dealer_code, visit_id ORDER BY save_seq)
