-- Invoice lines with their amounts, month and cleaned label. "units" are whole ten-thousandths of a
-- euro: one division of whole numbers gives an exact half where there is one.
SELECT *,
    coalesce(net_amount, sales_actual, 0)::DECIMAL(28, 4) AS amount,
    coalesce(dealer_landing_price, purchase_actual, 0)::DECIMAL(28, 4) AS purchase,
    (amount * 10000)::HUGEINT AS units,
    (purchase * 10000)::HUGEINT AS purchase_units,
    date_trunc('month', invoice_date)::DATE AS sales_month,
    coalesce(trim(aftersales_category, ' '), '') = '' AS is_blank,
    if(is_blank, 'Unknown', aftersales_category) AS category,
    invoice_date BETWEEN '2025-07-01' AND '2026-06-30' AS in_last_year
FROM sellout_lines
