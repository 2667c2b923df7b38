-- uses: district_page_plan search_page_parts pending_links
WITH pages AS (
    SELECT district, count(*) AS planned, count(*) FILTER (found.links IS NULL) AS missing
    FROM district_page_plan LEFT JOIN search_page_parts AS found USING (district, page_no)
    GROUP BY district
), links AS (
    SELECT district, count(*) AS listed, count(*) FILTER (is_pending) AS waiting,
        count(*) FILTER (is_pending AND is_fetched) AS fetched
    FROM (
        SELECT district, listing_path IN (FROM pending_links) AS is_pending,
            listing_path IN (SELECT listing_path FROM listing_pages WHERE http_status = 200) AS is_fetched
        FROM (SELECT DISTINCT district, unnest(links) AS listing_path FROM search_page_parts)
    )
    GROUP BY district
)
SELECT district, coalesce(planned, 0) AS planned_pages, coalesce(missing, 0) AS missing_pages,
    coalesce(listed, 0) AS listings, coalesce(waiting, 0) AS pending, coalesce(fetched, 0) AS ready
FROM (SELECT DISTINCT district FROM search_pages) LEFT JOIN pages USING (district) LEFT JOIN links USING (district)
