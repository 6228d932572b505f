-- uses: category_mix
SELECT dealer_code, country,
    list(
        struct_pack(
            aftersales_category, category_alias, dealer_mix_pct, country_benchmark_mix_pct, gap_pct
        )
        ORDER BY aftersales_category
    ) AS shares
FROM category_mix
WHERE dealer_code <> ''
GROUP BY ALL
