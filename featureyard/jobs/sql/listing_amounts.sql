-- uses: listing_facts
WITH texts AS (
    SELECT listing_path, price, asking_price, price_change, monthly_fee, monthly_cost, year_built,
        regexp_replace(replace(regexp_replace(floor_text, 'tr| ', '', 'g'), '½', '.5'), '^BV$', '0') AS floor_no
    FROM listing_facts
), numbers AS (
    SELECT listing_path,
        try_cast(regexp_extract(COLUMNS(* EXCLUDE (listing_path)), '^[+-]?[0-9]*[.]?[0-9]+$') AS DOUBLE) AS '\0'
    FROM texts
)
SELECT n.*, concat_ws(',',
    CASE WHEN t.price IS NOT NULL AND n.price IS NULL THEN 'price' END,
    CASE WHEN t.asking_price IS NOT NULL AND n.asking_price IS NULL THEN 'asking_price' END,
    CASE WHEN t.price_change IS NOT NULL AND n.price_change IS NULL THEN 'price_change' END,
    CASE WHEN t.monthly_fee IS NOT NULL AND n.monthly_fee IS NULL THEN 'monthly_fee' END,
    CASE WHEN t.monthly_cost IS NOT NULL AND n.monthly_cost IS NULL THEN 'monthly_cost' END,
    CASE WHEN t.year_built IS NOT NULL AND n.year_built IS NULL THEN 'year_built' END,
    CASE WHEN t.floor_no IS NOT NULL AND n.floor_no IS NULL THEN 'floor_no' END) AS rejected
FROM numbers AS n JOIN texts AS t USING (listing_path)
