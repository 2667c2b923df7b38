-- uses: plain_pages page_facts
WITH last_facts AS (
    SELECT listing_path,
        max_by(value, place) FILTER (name IN ('Slutpris', 'Sista bud')) AS price,
        max_by(value, place) FILTER (name = 'Utropspris') AS asking_price,
        max_by(value, place) FILTER (name = 'Prisutveckling') AS price_change,
        max_by(value, place) FILTER (name = 'Avgift') AS monthly_fee,
        max_by(value, place) FILTER (name = 'Driftskostnad') AS monthly_cost,
        max_by(value, place) FILTER (name = 'Bostadstyp') AS dwelling_type,
        max_by(value, place) FILTER (name = 'Våning') AS floor_text,
        max_by(value, place) FILTER (name = 'Byggår') AS year_built,
        max_by(value, place) FILTER (name = 'BRF') AS brf,
        max_by(href, place) FILTER (name = 'BRF') AS brf_link,
        max_by(value, place) FILTER (name = 'Energiklass') AS energy_class
    FROM plain_pages LEFT JOIN page_facts USING (listing_path)
    WHERE listing_path IS NOT NULL AND contains(html, '<@facts ')
    GROUP BY listing_path
)
SELECT listing_path, nullif(COLUMNS(* EXCLUDE (listing_path)), '') AS '\0'
FROM (
    SELECT * REPLACE (
        replace(replace(price, ' ', ''), 'kr', '') AS price,
        replace(replace(asking_price, ' ', ''), 'kr', '') AS asking_price,
        regexp_replace(split_part(price_change, '(', 1), '±|kr| ', '', 'g') AS price_change,
        replace(replace(monthly_fee, ' ', ''), 'kr/mån', '') AS monthly_fee,
        replace(replace(monthly_cost, ' ', ''), 'kr/mån', '') AS monthly_cost)
    FROM last_facts
)
