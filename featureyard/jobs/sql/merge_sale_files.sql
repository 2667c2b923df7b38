-- uses: stored_sales
SELECT row_id, row_number() OVER (ORDER BY file_no, row_id) AS line_no, * EXCLUDE (row_id, listing_path)
FROM stored_sales
