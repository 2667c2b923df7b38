-- uses: judged_sales
SELECT row_id, link, area, regexp_replace(street_name, '[-\x{A0}\x{AD}\x{200B}\x{200C}\x{2011}]', '', 'g') AS street_name,
    coalesce(street_no, 1) AS street_no, sqm, rooms, price, sold_date, coalesce(monthly_fee, 0) AS monthly_fee,
    coalesce(monthly_cost, 0) AS monthly_cost, floor_no, year_built, coalesce(brf, 'NoBRF') AS brf,
    coalesce(agency, 'NoAgency') AS agency
FROM judged_sales WHERE rule_no IS NULL
