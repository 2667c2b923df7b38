-- uses: daily_points
SELECT coalesce(area, '') AS area, count(*) AS sale_count,
    count(*) FILTER (point_source = 'address') AS by_address, count(*) FILTER (point_source = 'street') AS by_street,
    count(*) FILTER (point_source = 'gazetteer') AS by_gazetteer, count(*) FILTER (point_source = 'none') AS unlocated,
    (by_address + by_street) / sale_count AS known_share
FROM daily_points GROUP BY 1
