-- uses: priced_lines
SELECT dealer_code,
    (dealer_code IN (SELECT dealer_code FROM dealer_master)) IS TRUE AS in_master,
    count(*) AS line_count,
    count(*) - count(DISTINCT (
        customer_code, invoice_number, invoice_date, aftersales_category, net_amount, sales_actual,
        dealer_landing_price, purchase_actual, country, dealer_master_country, region, dealer_city,
        district_area
    )) AS repeated_lines,
    count(*) FILTER (invoice_date IS NULL) AS undated_lines,
    count(*) FILTER (net_amount IS NULL AND sales_actual IS NULL) AS unpriced_lines,
    count(*) FILTER (is_blank) AS blank_category_lines,
    count(*) FILTER (NOT is_blank
        AND category NOT IN (SELECT aftersales_category FROM category_list))
        AS unlisted_category_lines,
    count(*) FILTER (loaded_at::DATE - invoice_date > 7) AS late_lines
FROM priced_lines
GROUP BY dealer_code
