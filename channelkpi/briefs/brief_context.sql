-- All columns but the prompt, whose wording is free.
-- uses: stale_insights, match_benchmark, top_mix_gaps, last_visit_digest
WITH gaps AS (
    SELECT dealer_code,
        list(category_alias ORDER BY list_rank) FILTER (side = 'opportunity') AS under_sold,
        list(category_alias ORDER BY list_rank) FILTER (side = 'risk') AS over_sold
    FROM top_mix_gaps GROUP BY dealer_code
)
SELECT dealer_code, dealer_name, run_date,
    [b FOR b IN blocks IF b NOT IN ('customer_count_yoy', 'basket_gaps', 'category_mix')]
        AS kpi_blocks,
    coalesce(benchmark_type, 'none') AS benchmark_type,
    coalesce(under_sold, []) AS opportunities,
    coalesce(over_sold, []) AS risks,
    coalesce(visit_text, 'No previous submitted visit on record.') AS last_visit_text,
    (
        SELECT coalesce(string_agg(kpi_name || ': ' || rule_text, e'\n' ORDER BY rule_order), '')
        FROM kpi_rules WHERE rule_kind <> 'talking_point'
    ) AS rules_text
FROM profile_outlines
SEMI JOIN stale_insights USING (dealer_code)
LEFT JOIN (SELECT DISTINCT dealer_code, benchmark_type FROM match_benchmark) USING (dealer_code)
LEFT JOIN gaps USING (dealer_code)
LEFT JOIN last_visit_digest USING (dealer_code)
