-- uses: basket_gaps
SELECT dealer_code, analysis_period_start, analysis_period_end_exclusive,
    list(
        struct_pack(
            country, antecedent_category, below_benchmark_category, country_confidence_pct,
            dealer_confidence_pct, confidence_gap_pct, dealer_antecedent_baskets,
            dealer_joint_baskets
        )
        ORDER BY confidence_gap_pct DESC, country, antecedent_category, below_benchmark_category
    ) AS opportunities,
    count(*) OVER () AS total_dealers,
    (sum(count(*)) OVER ())::BIGINT AS total_opportunities
FROM basket_gaps
WHERE dealer_code <> ''
GROUP BY dealer_code, analysis_period_start, analysis_period_end_exclusive
