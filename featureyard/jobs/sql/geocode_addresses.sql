-- uses: clean_sales gazetteer_points
SELECT street_name, street_no, sale_count, lat, lon, lat IS NOT NULL AS located
FROM (
    SELECT street_name, CAST(trunc(street_no) AS BIGINT) AS street_no, count(*) AS sale_count
    FROM clean_sales WHERE street_name IS NOT NULL GROUP BY 1, 2
) LEFT JOIN gazetteer_points USING (street_name, street_no)
