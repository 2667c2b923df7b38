-- uses: clean_sales read_sales_csv known_address_points gazetteer_points
-- Each clean sale's point when known points go before the gazetteer.
WITH sales AS (
    SELECT row_id, s.area, s.street_name, trunc(s.street_no) AS house_no, coalesce(r.street_no >= 1, false) AS numbered
    FROM clean_sales AS s JOIN read_sales_csv AS r USING (row_id)
)
SELECT s.row_id, area, coalesce(a.lat, t.lat, g.lat) AS lat, coalesce(a.lon, t.lon, g.lon) AS lon,
    coalesce(a.point_level, t.point_level, CASE WHEN g.lat IS NULL THEN 'none' ELSE 'gazetteer' END) AS point_source
FROM sales AS s
LEFT JOIN known_address_points AS a
    ON a.point_level = CASE WHEN numbered THEN 'address' END AND a.street_name = s.street_name AND a.street_no = house_no
LEFT JOIN known_address_points AS t
    ON t.point_level = CASE WHEN NOT numbered THEN 'street' END AND t.street_name = s.street_name
LEFT JOIN gazetteer_points AS g ON g.street_name = s.street_name AND g.street_no = house_no
