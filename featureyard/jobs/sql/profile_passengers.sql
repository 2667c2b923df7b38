SELECT column_name, 'number' AS kind, count(value) AS filled_count, count(*) - count(value) AS null_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (
    SELECT nullif(CAST(COLUMNS('^(survived|pclass|age|sibsp|parch|fare)$') AS DOUBLE), 'NaN') AS '\0' FROM passengers
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (survived, pclass, age, sibsp, parch, fare))
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(value) AS filled_count, count(*) - count(value) AS null_count
FROM passengers UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, sex, ticket, cabin, embarked))
GROUP BY column_name
