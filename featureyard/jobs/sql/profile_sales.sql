-- uses: clean_sales
SELECT column_name, 'number' AS kind, count(value) AS filled_count, count(*) - count(value) AS null_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM clean_sales UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (street_no, sqm, rooms, price, monthly_fee, monthly_cost, floor_no, year_built))
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(value) AS filled_count, count(*) - count(value) AS null_count
FROM clean_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (link, area, street_name, brf, agency))
GROUP BY column_name
UNION ALL BY NAME
SELECT 'sold_date' AS column_name, 'date' AS kind, count(sold_date) AS filled_count,
    count(*) - count(sold_date) AS null_count
FROM clean_sales
