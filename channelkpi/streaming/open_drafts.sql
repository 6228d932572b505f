-- What the stream of open drafts holds once it has seen all saves.
-- uses: capture_upserts
SELECT dealer_code, form_type, count(*) OVER (PARTITION BY dealer_code, form_type) AS open_drafts,
    visit_id, save_seq, updated_at
FROM capture_upserts
WHERE status = 'draft'
QUALIFY row_number() OVER (PARTITION BY dealer_code, form_type ORDER BY updated_at DESC,
    visit_id) = 1
