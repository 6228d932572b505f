-- uses: submitted_captures
SELECT dealer_code, visit_id, place::INT AS action_no, action_text, visit_date, submitted_by,
    is_last AS from_last_visit,
    count(DISTINCT visit_id) OVER (PARTITION BY dealer_code, action_text) AS times_agreed
FROM (
    SELECT *, unnest(actions) AS action_text, generate_subscripts(actions, 1) AS place
    FROM submitted_captures
)
WHERE action_text <> ''
