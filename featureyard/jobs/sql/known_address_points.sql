-- uses: clean_sales gazetteer_points
WITH addresses AS (
    SELECT p.street_name, p.street_no, min(row_id) AS row_id, lat, lon
    FROM clean_sales AS s JOIN gazetteer_points AS p ON s.street_name = p.street_name AND trunc(s.street_no) = p.street_no
    WHERE sold_date < DATE '2020-01-01' GROUP BY ALL
)
SELECT 'address' AS point_level, * FROM addresses
UNION ALL
SELECT 'street', * FROM addresses QUALIFY row_number() OVER (PARTITION BY street_name ORDER BY row_id DESC) = 1
