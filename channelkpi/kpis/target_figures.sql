-- Three months of actual against target, per dealer and measure.
WITH feed AS (
    SELECT *, 'sales' AS measure, sales_actual_mtd AS actual, sales_target_mtd AS target
    FROM dealer_months
    UNION ALL
    SELECT *, 'purchase', purchase_actual_mtd, purchase_target_mtd FROM dealer_months
), months AS (
    SELECT measure, dealer_code, 'm' || (7 - cal_month) AS lag,
        max(actual) AS top_actual, max(target) AS top_target,
        round(top_actual::DECIMAL(28, 4) - top_target, 2)::DECIMAL(28, 2) AS gap,
        round(
            10000000 * top_actual::DECIMAL(28, 4) / nullif(10000 * top_target::DECIMAL(28, 4), 0)
        ) / 10 + 0.0 AS pct
    FROM feed
    WHERE cal_year = 2026
    GROUP BY measure, dealer_code, cal_month
)
PIVOT months ON lag IN ('m3', 'm2', 'm1')
USING max(top_actual) AS actual, max(top_target) AS target, max(gap) AS gap_eur,
    max(pct) AS achv_pct
GROUP BY measure, dealer_code
