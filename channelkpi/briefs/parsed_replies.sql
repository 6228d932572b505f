-- Every reply with its verdict. DuckDB reads trailing commas and NaN, so those are looked for
-- outside the strings. Repeated members are not covered here.
WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (content_blocks),
        array_to_string([b.block_text FOR b IN content_blocks IF b.block_type = 'text'], '') AS raw,
        if(
            regexp_matches(raw, '^\s*```'),
            regexp_extract(raw, '(?s)^\s*```(?:json)?(.*?)(?:```|$)', 1), raw
        ) AS bare,
        if(
            regexp_matches(regexp_replace(bare, '"(\\.|[^"\\])*"', '0', 'g'),
                '(?i),\s*[}\]]|nan|inf'),
            NULL, TRY_CAST(bare AS JSON)
        ) AS answer
    FROM model_replies
)
SELECT reply_id, dealer_code, run_date, replied_at,
    CASE
        WHEN stop_reason = 'max_tokens' THEN 'truncated'
        WHEN json_type(answer) = 'OBJECT' THEN 'accepted'
        ELSE 'invalid'
    END AS status,
    if(json_type(answer, 'summary') = 'VARCHAR', answer ->> 'summary', '') AS summary,
    json_extract(answer, '$.pitch[*]') AS pitch_items,
    json_extract(answer, '$.top_issues[*]') AS issue_items
FROM parsed
