-- uses: parsed_saves
SELECT source, save_seq, outcome, dealer_code, visit_id,
    (dealer_code, visit_id) <> (path_dealer_code, path_visit_id) AS rekeyed
FROM parsed_saves WHERE outcome = 'accepted'
UNION ALL
SELECT source, save_seq, outcome, path_dealer_code, path_visit_id, false
FROM parsed_saves WHERE outcome <> 'accepted'
