-- uses: current_saves
SELECT dealer_code, visit_id, save_seq, received_at, status, form_type, visit_date, updated_at,
    form_data
FROM current_saves WHERE source = 'visit'
