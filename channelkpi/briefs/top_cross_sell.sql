-- uses: basket_gaps
SELECT dealer_code,
    (row_number() OVER (
        PARTITION BY dealer_code
        ORDER BY confidence_gap_pct DESC, antecedent_category, below_benchmark_category, country
    ))::INT AS list_rank,
    antecedent_category AS when_dealer_orders, below_benchmark_category AS should_also_order,
    country_confidence_pct AS country_co_order_pct, dealer_confidence_pct AS dealer_co_order_pct,
    confidence_gap_pct AS co_order_gap_pct, dealer_antecedent_baskets AS dealer_antecedent_orders
FROM basket_gaps
WHERE dealer_antecedent_baskets >= 10 AND confidence_gap_pct >= 2
QUALIFY list_rank <= 6
