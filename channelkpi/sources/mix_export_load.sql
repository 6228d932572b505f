WITH latest AS (
    SELECT * FROM mix_exports
    WHERE dealer_code <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY dealer_code)
), cells AS (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (line_no, dealer_code, country))
    INTO NAME category_alias VALUE cell
), pieces AS (
    SELECT dealer_code, category_alias, unnest(parts) AS piece,
        generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *,
            string_split(rtrim(ltrim(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '{'), '}'), ', ')
                AS parts
        FROM cells
    )
), figures AS (
    SELECT dealer_code, category_alias,
        regexp_extract(piece, '^\s*([^=]*?)\s*=', 1) AS figure,
        TRY_CAST(regexp_extract(
            arg_max(piece, place), '^[^=]*=\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DOUBLE) AS number
    FROM pieces
    GROUP BY ALL
)
SELECT dealer_code, country, aftersales_category, category_alias,
    max(number) FILTER (figure = 'dealer_mix_pct') AS dealer_mix_pct,
    max(number) FILTER (figure = 'country_benchmark_mix_pct') AS country_benchmark_mix_pct,
    max(number) FILTER (figure = 'gap_pct') AS gap_pct
FROM latest
CROSS JOIN category_list
LEFT JOIN (FROM figures WHERE isfinite(number)) USING (dealer_code, category_alias)
GROUP BY ALL
