-- uses: both_targets
WITH places AS (
    SELECT *,
        row_number() OVER (PARTITION BY measure ORDER BY m1_achv_pct, dealer_code, dealer_name)
            AS worst,
        count(m1_achv_pct) OVER (PARTITION BY measure) + 1 - worst AS best,
        count(*) OVER (PARTITION BY measure) AS total_dealers
    FROM both_targets
)
SELECT measure, side, place::INT AS list_rank, dealer_code, dealer_name, m1_actual, m1_target,
    m1_achv_pct, total_dealers
FROM (UNPIVOT places ON worst, best INTO NAME side VALUE place)
WHERE m1_achv_pct IS NOT NULL AND place <= 5
