-- uses: plain_pages
SELECT district, page_no,
    replace(regexp_extract(html, '<@hits [^>]*>([^<]*)', 1), ' ', '') AS hit_text,
    regexp_extract_all(html, '<@hit [^>]*href=["'']([^"'']+)["'']', 1) AS links,
    list_filter(regexp_extract_all(html, '<@sold [^>]*>(\d{4}-\d\d-\d\d)<', 1),
        lambda day: try_cast(day AS DATE) IS NOT NULL) AS dates
FROM plain_pages WHERE district IS NOT NULL
