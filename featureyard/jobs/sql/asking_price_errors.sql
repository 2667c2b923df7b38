-- uses: read_sales_csv
SELECT coalesce(agency, 'NoAgency') AS agency, count(*) AS pairs, count(*) FILTER (price = 0) AS zero_targets,
    avg(abs(asking_price - price)) AS mae, sqrt(avg(pow(asking_price - price, 2))) AS rmse,
    avg(abs((asking_price - price) / price)) FILTER (price <> 0) AS mape,
    CASE WHEN count(DISTINCT price) > 1 THEN 1 - avg(pow(asking_price - price, 2)) / var_pop(price) END AS r2
FROM read_sales_csv WHERE price IS NOT NULL AND asking_price IS NOT NULL GROUP BY 1
