-- uses: clean_sales
SELECT year_built, count(*) AS sale_count FROM clean_sales GROUP BY year_built
