-- uses: search_page_parts latest_sale_dates
WITH pages AS (
    SELECT *, (SELECT latest_date FROM latest_sale_dates WHERE scope_name = 'all') AS cutoff FROM search_page_parts
), kept AS (
    SELECT * FROM pages
    QUALIFY bool_and(coalesce(CAST(list_max(dates) AS DATE) >= cutoff, false))
        OVER (PARTITION BY district ORDER BY page_no)
)
SELECT DISTINCT unnest(links) AS listing_path, cutoff FROM kept
