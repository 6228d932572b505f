-- uses: dealer_places, target_figures
SELECT * EXCLUDE (measure)
FROM (SELECT DISTINCT dealer_code, dealer_name FROM dealer_master WHERE region = 'UK IR')
LEFT JOIN dealer_places USING (dealer_code)
LEFT JOIN (FROM target_figures WHERE measure = 'sales') USING (dealer_code)
