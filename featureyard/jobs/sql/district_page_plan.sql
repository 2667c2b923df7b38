-- uses: search_page_results
SELECT district, CAST(n AS INTEGER) AS page_no, hits,
    '/slutpriser/' || district || '?objectType=L%C3%A4genhet&page=' || n AS url
FROM (
    SELECT district, hits, unnest(generate_series(1, hits // 35 + 1)) AS n FROM search_page_results WHERE page_no = 1
)
