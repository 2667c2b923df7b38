-- uses: plain_pages
-- The name and value pairs in the first fact box of each listing page, in page order.
SELECT listing_path, place,
    regexp_extract(fact, '<@name [^>]*>([^<]*)', 1) AS name,
    regexp_replace(regexp_extract(fact, '(?is)<@val [^>]*>(.*?)</div>', 1), '<[^>]*>', '', 'g') AS value,
    regexp_extract(fact, 'href="([^"]*)"', 1) AS href
FROM (
    SELECT listing_path, unnest(facts) AS fact, generate_subscripts(facts, 1) AS place
    FROM (
        SELECT listing_path, string_split(regexp_extract(html, '(?is)<@facts .*?(</div>){3}'), '<@fact ') AS facts
        FROM plain_pages WHERE listing_path IS NOT NULL
    )
)
WHERE contains(fact, '<@name ') AND contains(fact, '<@val ')
