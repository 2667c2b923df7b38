-- uses: stored_sales pending_links extract_sale_records
SELECT 'stored' AS origin, * EXCLUDE (file_no, listing_path) FROM stored_sales
UNION ALL BY NAME
SELECT 'new' AS origin, * EXCLUDE (listing_path, event_index)
FROM extract_sale_records SEMI JOIN pending_links USING (listing_path)
