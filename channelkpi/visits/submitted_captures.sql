-- The current captures that are submitted, with their actions and the dealer's last one marked.
-- uses: current_saves
SELECT *,
    [
        if(json_type(item) = 'VARCHAR', item ->> '$', NULL)
        FOR item IN json_extract(form, '$.actions_agreed[*]')
    ] AS actions,
    row_number() OVER (PARTITION BY dealer_code ORDER BY coalesce(visit_date, '') DESC,
        visit_id) = 1
        AS is_last
FROM current_saves
WHERE source = 'capture' AND status = 'submitted'
