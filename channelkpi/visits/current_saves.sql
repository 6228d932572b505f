-- The last accepted save of every visit and capture.
-- uses: parsed_saves
SELECT * FROM parsed_saves
WHERE outcome = 'accepted'
QUALIFY save_seq = max(save_seq) OVER (PARTITION BY source, dealer_code, visit_id)
