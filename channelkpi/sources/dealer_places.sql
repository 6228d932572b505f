-- Every geography that a dealer has sold under.
SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area
FROM sellout_lines
