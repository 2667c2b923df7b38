-- uses: clean_sales economy_by_month gazetteer_points
WITH shares AS (
    SELECT row_id, link, area, s.street_name, brf, agency,
        s.street_no / 300 AS street_no, (sqm - 10) / 790 AS sqm, (rooms - 1) / 19 AS rooms,
        (price - 150000) / 69850000 AS price,
        (year(sold_date) + month(sold_date) / 12 + day(sold_date) / 365 - 2010) / 15 AS sold_date,
        monthly_fee / 60000 AS monthly_fee, monthly_cost / 20000 AS monthly_cost, (floor_no + 3) / 38 AS floor_no,
        (year_built - 1850) / 173 AS year_built,
        coalesce((lat - 58.8) / (60.2e0 - 58.8e0), 0) AS lat,
        coalesce((lon - 17.5) / (19.1e0 - 17.5e0), 0) AS lon,
        (gdp - 505.1) / (630.14e0 - 505.1e0) AS gdp, (unemployment - 6.36) / (8.66e0 - 6.36e0) AS unemployment,
        (interest_rate + 0.5) / (2.64e0 + 0.5e0) AS interest_rate, p.lat IS NOT NULL AS located
    FROM clean_sales AS s
    LEFT JOIN economy_by_month ON month_start = date_trunc('month', sold_date)
    LEFT JOIN gazetteer_points AS p ON s.street_name = p.street_name AND trunc(s.street_no) = p.street_no
)
-- Multiplying a share by 0 keeps it null where it is missing, which least and greatest would not.
SELECT row_id, link, area, street_name, brf, agency,
    least(greatest(COLUMNS(* EXCLUDE (row_id, link, area, street_name, brf, agency, located)), 0), 1)
        + 0 * COLUMNS(* EXCLUDE (row_id, link, area, street_name, brf, agency, located)) AS '\0',
    located
FROM shares
