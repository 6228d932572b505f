-- The current records of both forms once their streams have seen all saves.
-- uses: current_saves
SELECT source, dealer_code, visit_id, save_seq, status, form_type, visit_date, updated_at,
    recommendation_id
FROM current_saves
