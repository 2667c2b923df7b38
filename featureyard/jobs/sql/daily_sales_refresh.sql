-- uses: stored_sales links_since_last_sale extract_sale_records
WITH fresh AS (SELECT * FROM extract_sale_records SEMI JOIN links_since_last_sale USING (listing_path))
SELECT 'stored' AS origin, * EXCLUDE (file_no, listing_path) FROM stored_sales ANTI JOIN fresh USING (listing_path)
UNION ALL BY NAME
SELECT 'new' AS origin, * EXCLUDE (listing_path, event_index) FROM fresh
