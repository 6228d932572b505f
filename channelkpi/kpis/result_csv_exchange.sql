-- uses: sales_vs_target
SELECT nullif(COLUMNS('^(dealer_.*|country|region|district_area)$'), '') AS '\1',
    COLUMNS('^(m\d_.*)$')::VARCHAR::DOUBLE AS '\1'
FROM sales_vs_target
