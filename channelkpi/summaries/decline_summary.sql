-- uses: mom_decline
WITH counted AS (
    SELECT *, len(string_split(categories_with_decline_pct, '%'))::INT - 1 AS named FROM mom_decline
)
SELECT (row_number() OVER (ORDER BY named DESC, dealer_code))::INT AS list_rank,
    dealer_code, named AS decline_category_count, categories_with_decline_pct,
    count(*) OVER () AS total_dealers,
    count(*) FILTER (named > 0) OVER () AS dealers_with_declines,
    count(*) FILTER (named = 0) OVER () AS dealers_no_decline
FROM counted
QUALIFY list_rank <= 5 AND named > 0
