-- uses: plain_pages
WITH parts AS (
    SELECT listing_path, regexp_extract_all(html, '<@address [^>]*>([^<]*)', 1)[1] AS address,
        regexp_extract_all(html, '<@sub [^>]*>([^<]*)', 1) AS subs
    FROM plain_pages WHERE listing_path IS NOT NULL
), judged AS (
    SELECT *, regexp_extract(address, '[0-9]+') AS digits,
        CASE WHEN address IS NULL THEN 'address'
             WHEN subs[1] IS NULL OR NOT contains(subs[1], ', ') THEN 'size'
             WHEN NOT contains(subs[2], ',') THEN 'area' END AS error
    FROM parts
), readable AS (
    SELECT listing_path,
        nullif(regexp_replace(replace(address, digits, ''), '[- ]', '', 'g'), '') AS street_name,
        nullif(digits, '') AS street_no,
        nullif(regexp_extract(split_part(subs[1], ', ', 1), '[0-9]+'), '') AS sqm,
        nullif(regexp_extract(split_part(subs[1], ', ', 2), '[0-9]+'), '') AS rooms,
        nullif(replace(split_part(subs[2], ',', 2), ' ', ''), '') AS area
    FROM judged WHERE error IS NULL
)
SELECT listing_path, street_name, street_no, sqm, rooms, area, error FROM judged LEFT JOIN readable USING (listing_path)
