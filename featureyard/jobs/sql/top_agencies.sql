-- uses: clean_sales
SELECT agency, CAST(row_number() OVER (ORDER BY count(*) DESC, agency) AS INTEGER) AS place, count(*) AS sale_count
FROM clean_sales GROUP BY agency QUALIFY place <= 20
