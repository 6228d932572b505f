-- uses: turnover_figures
WITH levels AS (
    SELECT *,
        if(historical_months_available < 4, 'Data <= 3 Months Available', NULL) AS short,
        ['Low', 'High'][1 + (t > 5)::INT] AS selling,
        ['Low', 'High'][1 + (p >= -15)::INT] AS buying
    FROM turnover_figures
)
SELECT * EXCLUDE (t, s, p, n, short, selling, buying),
    coalesce(short, selling || ' Turnover', 'Cannot Comment') AS turnover_tag,
    coalesce(
        short, ['Low', 'Stable', 'High'][2 + (p > 15)::INT - (p < -15)::INT] || ' Activity',
        'Cannot Comment'
    ) AS activity_tag,
    coalesce(
        short, ['Low', 'Stable', 'High'][2 + (n > 10)::INT - (n < -10)::INT] || ' Invoice Momentum',
        'Cannot Comment'
    ) AS invoice_momentum_tag,
    coalesce(
        short, selling || ' Turnover, ' || buying || ' Activity',
        'Cannot Comment - Historical Average Is Zero'
    ) AS dealer_segment,
    coalesce(
        short,
        MAP {
            'High/Low': 'Replenishment Opportunity', 'High/High': 'Growth Opportunity',
            'Low/Low': 'Dealer At Risk', 'Low/High': 'Sell-Out Improvement Opportunity'
        }[selling || '/' || buying],
        'Cannot Comment'
    ) AS ai_opportunity_tag,
    if(
        short IS NOT NULL OR p IS NULL,
        'Cannot Comment',
        ['Normal', 'Medium', 'High',
            'Critical'][1 + (p < -15)::INT + (p <= -25)::INT + (p <= -40)::INT]
    ) AS purchase_risk_level,
    if(short IS NOT NULL, 5, 4 - if(t > 5, 2, 0) - if(p < -15, 1, 0)) AS priority
FROM levels
