-- uses: plain_pages
SELECT listing_path,
    CASE WHEN html IS NULL THEN 'fetch_failed'
         WHEN NOT contains(html, '<@facts ') THEN 'no_facts'
         WHEN NOT contains(html, '<@sale ') THEN 'no_sales' END AS reason
FROM (SELECT DISTINCT listing_path FROM listing_pages) LEFT JOIN plain_pages USING (listing_path)
WHERE reason IS NOT NULL
