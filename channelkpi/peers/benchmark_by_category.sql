WITH delivered AS (
    SELECT 'market_only' AS benchmark_type, * FROM market_benchmarks
    UNION ALL BY NAME
    SELECT 'market+segment' AS benchmark_type, * FROM segment_benchmarks
), billionths AS (
    SELECT benchmark_type, country, segment, aftersales_category,
        TRY_CAST(COLUMNS('(.*_per_dealer)') * 1e9 AS HUGEINT) AS '\1'
    FROM delivered
    WHERE aftersales_category <> ''
)
SELECT benchmark_type, country, segment, aftersales_category,
    round(sum(COLUMNS('(.*_per_dealer)')) / (1e7 * count(COLUMNS('(.*_per_dealer)')))) / 100 + 0.0
        AS '\1',
    count(*) AS source_rows
FROM billionths
GROUP BY ALL
