-- uses: search_page_parts
SELECT district, page_no,
    CASE WHEN regexp_full_match(hit_text, '[0-9]{1,9}') THEN CAST(hit_text AS BIGINT) END AS hits,
    coalesce(array_to_string(links, ' '), '') AS links,
    CAST(len(links) AS INTEGER) AS link_count,
    coalesce(array_to_string(dates, ' '), '') AS sold_dates,
    CAST(list_max(dates) AS DATE) AS newest_date
FROM search_page_parts
