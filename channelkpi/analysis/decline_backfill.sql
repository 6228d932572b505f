-- uses: priced_lines
WITH calendar AS (
    SELECT unnest(range(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE AS sales_month
    FROM priced_lines
), sold AS (
    SELECT dealer_code, category, sales_month, sum(units) AS units
    FROM priced_lines
    WHERE dealer_code IS NOT NULL AND category IN (SELECT aftersales_category FROM category_list)
    GROUP BY ALL
), steps AS (
    SELECT *, coalesce(units, 0) AS later,
        lag(units) OVER (PARTITION BY dealer_code, category ORDER BY sales_month) AS earlier,
        if(earlier > 0 AND later < earlier, (earlier - later) / 10000, NULL) AS lost,
        100 * lost / (earlier / 10000) AS fall
    FROM (SELECT DISTINCT dealer_code, category FROM sold)
    CROSS JOIN calendar
    LEFT JOIN sold USING (dealer_code, category, sales_month)
), judged AS (
    SELECT dealer_code, category AS aftersales_category, sales_month AS report_month,
        (count(fall) OVER recent)::INT AS declining_steps,
        list_sum(list(fall) OVER recent) / declining_steps AS avg_decline_pct
    FROM steps
    WINDOW recent AS (PARTITION BY dealer_code, category ORDER BY sales_month ROWS 2 PRECEDING)
)
SELECT *,
    date_diff('month', max(report_month) FILTER (declining_steps < 2) OVER (
        PARTITION BY dealer_code, aftersales_category ORDER BY report_month
    ), report_month)::INT AS months_running
FROM judged
QUALIFY declining_steps >= 2
