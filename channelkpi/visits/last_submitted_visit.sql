-- uses: submitted_captures
SELECT dealer_code, visit_id, visit_date, submitted_by,
    form_strings['overall_status'] AS overall_status,
    form_strings['biggest_challenge'] AS biggest_challenge,
    form_strings['biggest_opportunity'] AS biggest_opportunity,
    form_strings['contact_met'] AS contact_met
FROM submitted_captures WHERE is_last
