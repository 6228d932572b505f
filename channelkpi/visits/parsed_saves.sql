-- Every save of both logs with its verdict. DuckDB reads trailing commas and NaN, so those are
-- looked for outside the strings. Repeated members are not covered here.
WITH saves AS (
    SELECT 'visit' AS source, * FROM visit_saves UNION SELECT 'capture', * FROM capture_saves
), parsed AS (
    SELECT * RENAME (dealer_code AS path_dealer_code, visit_id AS path_visit_id),
        coalesce(nullif(body_json, ''), '{}') AS sent,
        if(
            regexp_matches(regexp_replace(sent, '"(\\.|[^"\\])*"', '0', 'g'),
                '(?i),\s*[}\]]|nan|inf'),
            NULL, TRY_CAST(sent AS JSON)
        ) AS body
    FROM saves
), members AS (
    SELECT *,
        map_from_entries([
            (k, body ->> k) FOR k IN json_keys(body) IF json_type(json_extract(body, k)) = 'VARCHAR'
        ]) AS strings,
        if(json_type(body, 'form_data') = 'NULL', NULL, json_extract(body, 'form_data')) AS form
    FROM parsed
)
SELECT * EXCLUDE (strings, sent, body_json),
    if(json_exists(body, '$.dealer_code'), strings['dealer_code'], path_dealer_code) AS dealer_code,
    if(json_exists(body, '$.visit_id'), strings['visit_id'], path_visit_id) AS visit_id,
    CASE
        WHEN body IS NULL THEN 'invalid_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN dealer_code <> '' AND visit_id <> '' THEN 'accepted'
        ELSE 'bad_key'
    END AS outcome,
    strings['status'] AS status, strings['form_type'] AS form_type,
    strings['visit_date'] AS visit_date, strings['updated_at'] AS updated_at,
    strings['submitted_by'] AS submitted_by,
    if(source = 'capture', strings['recommendation_id'], NULL) AS recommendation_id,
    form::VARCHAR AS form_data,
    map_from_entries([
        (k, form ->> k) FOR k IN json_keys(form) IF json_type(json_extract(form, k)) = 'VARCHAR'
    ]) AS form_strings
FROM members
