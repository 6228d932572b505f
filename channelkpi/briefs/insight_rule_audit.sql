-- uses: parsed_replies, decline_risk
SELECT reply_id, dealer_code,
    len(pitch_items) IN (5, 6) AS pitch_ok,
    len(issue_items) BETWEEN 2 AND 5 AS issues_ok,
    len([i FOR i IN issue_items IF list_contains(flagged, i ->> 'title') IS NOT TRUE])::INT
        AS unsupported_issues,
    pitch_ok AND issues_ok AND unsupported_issues = 0 AS passed
FROM parsed_replies
LEFT JOIN (SELECT dealer_code, list(aftersales_category) AS flagged FROM decline_risk GROUP BY ALL)
    USING (dealer_code)
WHERE status = 'accepted' AND run_date = '2026-07-15'
