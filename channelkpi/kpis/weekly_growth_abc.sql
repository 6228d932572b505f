WITH sums AS (
    SELECT dealer_code, sum(net_amount) AS total,
        sum(net_amount) FILTER (week(invoice_date) = 19) AS w19,
        sum(net_amount) FILTER (week(invoice_date) = 20) AS w20,
        sum(net_amount) FILTER (week(invoice_date) = 21) AS w21,
        sum(net_amount) FILTER (week(invoice_date) = 22) AS w22
    FROM sellout_lines
    GROUP BY dealer_code
)
SELECT dealer_code,
    round(COLUMNS('^w(\d+)$'), 2)::DECIMAL(28, 2) AS 'week_\1_sales',
    round(100000000 * (w22 - w21) / nullif(10000 * w21, 0)) / 100 + 0.0 AS wow_21_22_growth_pct,
    round(total, 2)::DECIMAL(28, 2) AS total_sales,
    if(total_sales > 260000, 'A', if(total_sales > 60000, 'B', 'C')) AS dealer_abc_seg
FROM sums
