-- The visits with notes that are recent or lack a rating.
-- uses: submitted_captures, visit_sales_effect
SELECT dealer_code, visit_id,
    if(form_strings['overall_status'] IN ('green', 'amber', 'red'), form_strings['overall_status'],
        NULL)
        AS overall_status
FROM submitted_captures JOIN visit_sales_effect USING (dealer_code, visit_id)
WHERE form_strings['visit_notes'] <> '' AND (overall_status IS NULL OR visit_day >= '2026-05-01')
