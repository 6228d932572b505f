-- uses: top_mix_gaps, top_cross_sell
SELECT m.dealer_code, aftersales_category,
    (row_number() OVER (PARTITION BY m.dealer_code ORDER BY m.list_rank))::INT AS lead_rank,
    gap_pct, count(*)::INT AS pair_count,
    arg_min(when_dealer_orders, c.list_rank) AS when_dealer_orders,
    arg_min(co_order_gap_pct, c.list_rank) AS co_order_gap_pct
FROM top_mix_gaps AS m
JOIN top_cross_sell AS c ON c.dealer_code = m.dealer_code
    AND should_also_order = aftersales_category
WHERE side = 'opportunity'
GROUP BY m.dealer_code, aftersales_category, m.list_rank, gap_pct
