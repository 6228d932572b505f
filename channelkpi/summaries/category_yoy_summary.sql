-- uses: category_year_changes
WITH means AS (
    SELECT category_alias, aftersales_category, category_order, count(yoy_pct) AS rows_counted,
        round(sum(round(100 * yoy_pct)::HUGEINT) / count(yoy_pct)) / 100 + 0.0 AS avg_yoy_pct
    FROM category_list LEFT JOIN category_year_changes USING (category_alias)
    GROUP BY ALL
), places AS (
    SELECT category_alias,
        row_number() OVER (ORDER BY avg_yoy_pct DESC, category_order) AS place,
        place - greatest(count(*) OVER () - 5, 0) AS place_at_end
    FROM means
    WHERE avg_yoy_pct IS NOT NULL
)
SELECT means.* EXCLUDE (category_order),
    if(place <= 5, place, NULL)::INT AS best_rank,
    if(place_at_end > 0, place_at_end, NULL)::INT AS worst_rank
FROM means LEFT JOIN places USING (category_alias)
