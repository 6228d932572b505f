WITH dealers AS (
    SELECT country, dealer_code, sum(net_amount)::DECIMAL(28, 4) AS turnover,
        count(DISTINCT invoice_number) AS invoice_count,
        (DATE '2026-06-30' - max(invoice_date))::INT AS recency_days
    FROM sellout_lines
    WHERE invoice_date BETWEEN '2026-04-01' AND '2026-06-30'
        AND country IS NOT NULL AND dealer_code IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(turnover) OVER peers)::VARCHAR::DOUBLE / count(turnover) OVER peers AS avg_turnover,
    (turnover * count(turnover) OVER peers > sum(turnover) OVER peers) IS TRUE AS high_turnover,
    invoice_count < 2 OR recency_days > 30 AS low_activity,
    high_turnover AND low_activity AS flagged
FROM dealers
WINDOW peers AS (PARTITION BY country)
