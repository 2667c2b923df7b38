-- uses: plain_pages listing_headers listing_facts
WITH events AS (
    SELECT listing_path, unnest(sales) AS sale, CAST(generate_subscripts(sales, 1) - 1 AS INTEGER) AS event_index
    FROM (SELECT listing_path, string_split(html, '<@sale ')[2:] AS sales FROM plain_pages)
)
SELECT listing_path, event_index, event_index || '-' || listing_path AS link, area, street_name, street_no, sqm, rooms,
    nullif(replace(replace(regexp_extract(sale, '<@price [^>]*>([^<]*)', 1), ' ', ''), 'kr', ''), '') AS price,
    CASE WHEN event_index = 0 THEN asking_price END AS asking_price,
    CASE WHEN event_index = 0 THEN price_change END AS price_change,
    nullif(regexp_extract(sale, '<@day [^>]*>([^<]*)', 1), '') AS sold_date,
    CAST(NULL AS VARCHAR) AS price_per_sqm, CAST(NULL AS VARCHAR) AS days_listed,
    monthly_fee, dwelling_type, monthly_cost, floor_text, year_built, brf, brf_link, energy_class,
    nullif(regexp_extract(sale, '<@agency [^>]*>([^<]*)', 1), '') AS agency
FROM events JOIN listing_facts USING (listing_path) JOIN listing_headers USING (listing_path)
