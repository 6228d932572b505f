-- uses: category_year_changes
WITH wide AS (
    PIVOT category_year_changes
    ON category_alias IN (
        'service_kits', 'filters', 'oils_fluids', 'brake_friction', 'brake_hydraulics', 'steering',
        'engine_internals', 'cooling', 'exhaust', 'driveline', 'body_panels', 'glazing', 'lamps',
        'paint', 'batteries', 'sensors', 'charging_gear', 'rims', 'tyres', 'fasteners', 'roof_tow',
        'cabin_decor', 'vintage_stock', 'two_wheeler', 'workshop_tools', 'apparel',
        'unknown_category'
    )
    USING max(cy) AS cy, max(ly) AS ly, max(yoy_pct) AS yoy_pct
)
SELECT dealer_code, country, dealer_master_country, region, dealer_city, district_area,
    COLUMNS('(.*)_cy$') AS '\1', COLUMNS('_ly$'), COLUMNS('_yoy_pct$')
FROM wide
