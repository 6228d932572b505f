-- The figures of each profile that rest on the invoice lines.
-- uses: profile_outlines
SELECT run_date, dealer_code, len(blocks)::INT AS block_count, segment, categories_with_decline_pct,
    customer_count_last_3_months, growth_degrowth_pct, turnover_score, purchase_growth_pct,
    coalesce(gaps, 0) AS basket_gap_count, changes AS category_yoy, shares AS category_mix
FROM profile_outlines
LEFT JOIN abc_segmentation USING (dealer_code)
LEFT JOIN (SELECT DISTINCT dealer_code, categories_with_decline_pct FROM mom_decline)
    USING (dealer_code)
LEFT JOIN (SELECT DISTINCT dealer_code, customer_count_last_3_months FROM customer_trend)
    USING (dealer_code)
LEFT JOIN (
    SELECT DISTINCT ON (dealer_code) * FROM customer_count_yoy
    ORDER BY country DESC, dealer_master_country DESC, dealer_city DESC, district_area DESC
) USING (dealer_code)
LEFT JOIN (SELECT DISTINCT ON (dealer_code) * FROM turnover_activity ORDER BY country DESC)
    USING (dealer_code)
LEFT JOIN (SELECT dealer_code, count(*) AS gaps FROM basket_gaps GROUP BY ALL) USING (dealer_code)
LEFT JOIN (
    SELECT DISTINCT ON (dealer_code) dealer_code,
        list(struct_pack(category_alias, yoy_pct) ORDER BY category_order) AS changes
    FROM category_year_changes JOIN category_list USING (category_alias)
    GROUP BY dealer_code, country, dealer_master_country, region, dealer_city, district_area
    ORDER BY country DESC, dealer_master_country DESC, dealer_city DESC, district_area DESC
) USING (dealer_code)
LEFT JOIN (
    SELECT DISTINCT ON (dealer_code) dealer_code, list(
        struct_pack(category_alias, dealer_mix_pct, country_benchmark_mix_pct, gap_pct)
        ORDER BY category_order
    ) AS shares
    FROM category_mix JOIN category_list USING (category_alias)
    GROUP BY dealer_code, country
    ORDER BY country DESC
) USING (dealer_code)
