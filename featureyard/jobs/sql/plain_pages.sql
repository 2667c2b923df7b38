-- The current fetch of every search and listing page, simplified so that patterns can stand in for a parser:
-- no comments or scripts, entities decoded, and each element of a known class opened as <@class ...>.
-- This holds for well-nested pages with the entities named here; the jobs' own tests cover other markup.
WITH fetches AS (
    SELECT district, page_no, NULL AS listing_path, html FROM search_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY district, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
    UNION ALL
    SELECT NULL, NULL, listing_path, html FROM listing_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY listing_path ORDER BY fetched_at DESC, fetch_id DESC) = 1
), marked AS (
    SELECT * REPLACE (regexp_replace(
        regexp_replace(coalesce(html, ''), '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
        '<\w+([^>]*?) (?i:class)=(?:["''](?:[\w-]+ )*)?'
            || '(hits|hit|sold|address|sub|facts|fact|name|val|sale|price|day|agency)((?:[ "''][^>]*)?)>',
        '<@\2 \1\3>', 'g') AS html)
    FROM fetches
)
SELECT * REPLACE (coalesce(array_to_string(list_transform(regexp_extract_all(html, '&#?\w+;|&|[^&]+'), lambda piece:
    CASE WHEN piece LIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
         WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
         ELSE coalesce(MAP {
             '&amp;': '&', '&quot;': '"', '&aring;': 'å', '&auml;': 'ä', '&ouml;': 'ö', '&sup2;': '²',
             '&frac12;': '½', '&shy;': chr(173), '&nbsp;': chr(160)
         }[piece], piece) END), ''), '') AS html)
FROM marked
