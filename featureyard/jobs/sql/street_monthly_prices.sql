-- uses: clean_sales
WITH observed AS (
    SELECT street_name, CAST(date_trunc('month', sold_date) AS DATE) AS seen, count(*) AS n, avg(price / sqm) AS level
    FROM clean_sales
    WHERE street_name IS NOT NULL AND sold_date IS NOT NULL AND price IS NOT NULL AND sqm > 0 GROUP BY ALL
), months AS (
    SELECT street_name, CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM observed GROUP BY street_name
), filled AS (
    SELECT m.street_name, month_start, CASE WHEN a.seen = b.seen THEN a.n ELSE 0 END AS sale_count,
        CASE WHEN a.seen = b.seen THEN a.level
             ELSE a.level + (b.level - a.level) * (month_start - a.seen) / (b.seen - a.seen) END AS price_per_sqm
    FROM months AS m
    ASOF JOIN observed AS a ON m.street_name = a.street_name AND month_start >= a.seen
    ASOF JOIN observed AS b ON m.street_name = b.street_name AND month_start <= b.seen
)
SELECT * EXCLUDE (change), CASE WHEN abs(change) >= 0.001 THEN change ELSE 0 END AS month_change
FROM (
    SELECT *, price_per_sqm - lag(price_per_sqm) OVER (PARTITION BY street_name ORDER BY month_start) AS change
    FROM filled
)
