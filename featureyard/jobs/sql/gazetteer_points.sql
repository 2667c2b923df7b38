SELECT street_name, CAST(street_no AS BIGINT) AS street_no, round_even(lat, 6) AS lat, round_even(lon, 6) AS lon
FROM gazetteer WHERE isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (PARTITION BY street_name, street_no ORDER BY place_id) = 1
