-- One row per dealer of the register.
SELECT dealer_code, max(dealer_name) AS dealer_name, max(country) AS country,
    max(region) AS region, max(dealer_city) AS dealer_city
FROM dealer_master
GROUP BY dealer_code
