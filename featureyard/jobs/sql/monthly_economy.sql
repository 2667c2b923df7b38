WITH observed AS (
    SELECT series_name, CAST(date_trunc('month', obs_date) AS DATE) AS seen, count(*) AS n, avg(obs_value) AS level
    FROM macro_series WHERE obs_date IS NOT NULL AND isfinite(obs_value) GROUP BY ALL
), months AS (
    SELECT series_name, CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM observed GROUP BY series_name
), filled AS (
    SELECT m.series_name, month_start, CASE WHEN a.seen = b.seen THEN a.n ELSE 0 END AS observations,
        CASE WHEN a.seen = b.seen THEN a.level
             ELSE a.level + (b.level - a.level) * (month_start - a.seen) / (b.seen - a.seen) END AS month_value
    FROM months AS m
    ASOF JOIN observed AS a ON m.series_name = a.series_name AND month_start >= a.seen
    ASOF JOIN observed AS b ON m.series_name = b.series_name AND month_start <= b.seen
)
SELECT *, coalesce(month_value - lag(month_value) OVER (PARTITION BY series_name ORDER BY month_start), 0) AS month_change
FROM filled
