-- The turnover baselines, followed by the unrounded score T and growth rates S, P and N.
-- uses: priced_lines
WITH dated AS (
    SELECT *,
        (max(sales_month) OVER () - INTERVAL 1 MONTH)::DATE AS anchor,
        date_diff('month', sales_month, anchor) AS age
    FROM priced_lines
    WHERE invoice_date IS NOT NULL
), latest AS (
    SELECT DISTINCT ON (country, dealer_code)
        country, dealer_code, dealer_master_country, region, dealer_city, district_area, anchor
    FROM dated
    ORDER BY invoice_date DESC, dealer_master_country DESC, region DESC, dealer_city DESC,
        district_area DESC
), monthly AS (
    UNPIVOT (
        SELECT country, dealer_code, age, sum(purchase_units) AS purchase, sum(units) AS sales,
            10000 * count(DISTINCT invoice_number)::HUGEINT AS invoices
        FROM dated WHERE age BETWEEN 0 AND 5 GROUP BY ALL
    ) ON purchase, sales, invoices INTO NAME measure VALUE units
), measures AS (
    SELECT country, dealer_code, measure, map(list(age), list(units)) AS by_age,
        count(*) FILTER (age > 0) AS months, sum(units) FILTER (age > 0) AS history,
        max(units) FILTER (age = 0) AS now
    FROM monthly
    GROUP BY ALL
    HAVING now IS NOT NULL
), shown AS (
    SELECT *,
        array_to_string(
            [round(coalesce(by_age[a], 0)::BIGINT * 0.0001, 1) FOR a IN [5, 4, 3, 2, 1]], ', '
        ) AS listed,
        round(history / (1000 * months)) / 10 + 0.0 AS average,
        round(now / 1000) / 10 + 0.0 AS latest_value,
        now * months - history AS excess,
        if(history > 0, history, NULL) AS base,
        round(1000 * excess / base) / 10 + 0.0 AS growth
    FROM measures
)
SELECT latest.* EXCLUDE (anchor),
    anchor AS current_reporting_month,
    strftime(anchor, '%b-%Y') AS current_month_name,
    array_to_string([strftime(anchor - to_months(a), '%b-%Y') FOR a IN [5, 4, 3, 2, 1]], ', ')
        AS historical_month_sequence,
    bought.listed AS historical_purchase_values,
    bought.average AS dealer_avg_monthly_purchase_value,
    bought.latest_value AS current_month_purchase_value,
    bought.growth AS purchase_growth_pct,
    sold.listed AS historical_sales_values,
    sold.average AS dealer_avg_monthly_sales_revenue,
    sold.latest_value AS current_month_sales_revenue,
    sold.growth AS sales_growth_pct,
    billed.listed AS historical_invoice_counts,
    billed.average AS dealer_avg_monthly_sales_invoice_count,
    billed.latest_value AS current_month_sales_invoice_count,
    billed.growth AS invoice_growth_pct,
    round(
        (800 * sold.excess * billed.base + 200 * billed.excess * sold.base)
            / (sold.base * billed.base)
    ) / 10 + 0.0 AS turnover_score,
    sold.months::INT AS historical_months_available,
    (80 * sold.excess * billed.base + 20 * billed.excess * sold.base) / (sold.base * billed.base)
        AS t,
    100 * sold.excess / sold.base AS s,
    100 * bought.excess / bought.base AS p,
    100 * billed.excess / billed.base AS n
FROM latest
JOIN (FROM shown WHERE measure = 'purchase') AS bought USING (country, dealer_code)
JOIN (FROM shown WHERE measure = 'sales') AS sold USING (country, dealer_code)
JOIN (FROM shown WHERE measure = 'invoices') AS billed USING (country, dealer_code)
WHERE region = 'UK IR'
