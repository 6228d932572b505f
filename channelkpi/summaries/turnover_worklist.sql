-- uses: turnover_activity, turnover_figures
SELECT country, dealer_code,
    row_number() OVER (ORDER BY priority, t DESC, s DESC, country, dealer_code) AS list_rank,
    priority, turnover_score, dealer_segment, purchase_risk_level,
    dealer_segment = 'High Turnover, Low Activity' AS flagged,
    count(*) FILTER (flagged) OVER () AS flagged_count,
    count(*) OVER () AS total_dealers
FROM turnover_activity
JOIN (SELECT country, dealer_code, t, s FROM turnover_figures) USING (country, dealer_code)
