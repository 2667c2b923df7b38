-- uses: search_page_parts
SELECT listing_path, count(DISTINCT district) AS districts
FROM (SELECT district, unnest(links) AS listing_path FROM search_page_parts)
GROUP BY listing_path
