-- uses: category_steps
WITH places AS (
    SELECT DISTINCT dealer_code, country, dealer_master_country, region, dealer_city, district_area
    FROM sellout_lines
    WHERE dealer_code IS NOT NULL AND region = 'UK IR'
        AND invoice_date BETWEEN '2026-04-01' AND '2026-06-30'
), grid AS (
    SELECT places.*,
        list(concat_ws(', ',
            round(coalesce(m3, 0)::BIGINT * 0.0001, 2),
            round(coalesce(m2, 0)::BIGINT * 0.0001, 2),
            round(coalesce(m1, 0)::BIGINT * 0.0001, 2)
        ) ORDER BY category_order) AS cell,
        string_agg(aftersales_category || ': ' || mean_drop || '%', ', ' ORDER BY category_order)
            AS named
    FROM places
    CROSS JOIN category_list
    LEFT JOIN category_steps USING (dealer_code, aftersales_category)
    GROUP BY ALL
)
SELECT * EXCLUDE (cell, named),
    cell[1] AS service_kits, cell[2] AS filters, cell[3] AS oils_fluids, cell[4] AS brake_friction,
    cell[5] AS brake_hydraulics, cell[6] AS steering, cell[7] AS engine_internals,
    cell[8] AS cooling, cell[9] AS exhaust, cell[10] AS driveline, cell[11] AS body_panels,
    cell[12] AS glazing, cell[13] AS lamps, cell[14] AS paint, cell[15] AS batteries,
    cell[16] AS sensors, cell[17] AS charging_gear, cell[18] AS rims, cell[19] AS tyres,
    cell[20] AS fasteners, cell[21] AS roof_tow, cell[22] AS cabin_decor, cell[23] AS vintage_stock,
    cell[24] AS two_wheeler, cell[25] AS workshop_tools, cell[26] AS apparel,
    cell[27] AS unknown_category,
    coalesce(named, 'None') AS categories_with_decline_pct
FROM grid
