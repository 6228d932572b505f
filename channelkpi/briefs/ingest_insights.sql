-- uses: parsed_replies, last_submitted_visit
SELECT dealer_code, reply_id, run_date, replied_at AS generated_at, summary,
    [
        {
            'num': if(json_type(i, 'num') LIKE '%BIGINT', TRY_CAST(i ->> 'num' AS INT), NULL),
            'title': if(json_type(i, 'title') = 'VARCHAR', i ->> 'title', NULL),
            'root_cause': if(json_type(i, 'root_cause') = 'VARCHAR', i ->> 'root_cause', NULL),
            'impact': if(json_type(i, 'impact') = 'VARCHAR', i ->> 'impact', NULL)
        }
        FOR i IN issue_items
    ] AS top_issues,
    [
        {
            'issue': if(json_type(i, 'issue') = 'VARCHAR', i ->> 'issue', NULL),
            'data': if(json_type(i, 'data') = 'VARCHAR', i ->> 'data', NULL),
            'action': if(json_type(i, 'action') = 'VARCHAR', i ->> 'action', NULL)
        }
        FOR i IN pitch_items
    ] AS pitch,
    last_visit_meta
FROM parsed_replies
LEFT JOIN (
    SELECT dealer_code,
        struct_pack(visit_date, overall_status, biggest_challenge, biggest_opportunity, contact_met)
            AS last_visit_meta
    FROM last_submitted_visit
) USING (dealer_code)
WHERE status = 'accepted'
QUALIFY reply_id = max(reply_id) OVER (PARTITION BY dealer_code)
