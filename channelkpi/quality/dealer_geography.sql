SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
    count(*) AS line_count, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    count(*) OVER (PARTITION BY dealer_code) AS geography_count,
    row_number() OVER (
        PARTITION BY dealer_code
        ORDER BY max(invoice_date) DESC, country DESC, dealer_master_country DESC, region DESC,
            dealer_city DESC, district_area DESC
    ) = 1 AS is_latest
FROM sellout_lines
WHERE dealer_code IS NOT NULL
GROUP BY dealer_code, country, dealer_master_country, region, dealer_city, district_area
