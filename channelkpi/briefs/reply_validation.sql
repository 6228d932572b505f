-- uses: parsed_replies
SELECT reply_id, dealer_code, run_date, status,
    if(status = 'accepted', len(pitch_items), NULL)::INT AS pitch_count,
    if(status = 'accepted', len(issue_items), NULL)::INT AS issue_count,
    pitch_count = 0 AS empty_pitch
FROM parsed_replies
