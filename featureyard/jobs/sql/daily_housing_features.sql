-- uses: build_housing_features daily_points
SELECT f.* REPLACE (
        least(greatest((p.lat - 58.8) / (60.2e0 - 58.8e0), 0), 1) AS lat,
        least(greatest((p.lon - 17.5) / (19.1e0 - 17.5e0), 0), 1) AS lon,
        p.lat IS NOT NULL AS located),
    point_source
FROM build_housing_features AS f JOIN daily_points AS p USING (row_id)
