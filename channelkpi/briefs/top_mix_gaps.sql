-- uses: category_mix
SELECT dealer_code, if(gap_pct > 0, 'opportunity', 'risk') AS side,
    (row_number() OVER (PARTITION BY dealer_code, side ORDER BY abs(gap_pct) DESC,
        category_order))::INT
        AS list_rank,
    aftersales_category, category_alias, dealer_mix_pct, country_benchmark_mix_pct, gap_pct
FROM (FROM category_mix QUALIFY country = max(country) OVER (PARTITION BY dealer_code))
JOIN category_list USING (aftersales_category, category_alias)
WHERE country_benchmark_mix_pct >= 1 AND gap_pct <> 0
QUALIFY list_rank <= 5
