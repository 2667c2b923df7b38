-- uses: read_sales_csv
SELECT 'area' AS scope_name, coalesce(area, '') AS area, count(sold_date) AS dated_rows,
    greatest(max(sold_date), DATE '2000-01-01') AS latest_date
FROM read_sales_csv GROUP BY 2
UNION ALL
SELECT 'all', '', count(sold_date), greatest(max(sold_date), DATE '2000-01-01') FROM read_sales_csv
