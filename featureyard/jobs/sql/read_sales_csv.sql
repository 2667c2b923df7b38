-- uses: stored_sales
WITH typed AS (
    SELECT row_id, link, area, street_name, floor_text, brf, agency,
        try_cast(regexp_extract(
            COLUMNS('^(street_no|sqm|rooms|price|asking_price|price_change|monthly_fee|monthly_cost|year_built)$'),
            '^[+-]?[0-9]*[.]?[0-9]+$') AS DOUBLE) AS '\0',
        try_cast(regexp_extract(sold_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS sold_date
    FROM stored_sales
)
SELECT n.*, concat_ws(',',
    CASE WHEN t.street_no IS NOT NULL AND n.street_no IS NULL THEN 'street_no' END,
    CASE WHEN t.sqm IS NOT NULL AND n.sqm IS NULL THEN 'sqm' END,
    CASE WHEN t.rooms IS NOT NULL AND n.rooms IS NULL THEN 'rooms' END,
    CASE WHEN t.price IS NOT NULL AND n.price IS NULL THEN 'price' END,
    CASE WHEN t.asking_price IS NOT NULL AND n.asking_price IS NULL THEN 'asking_price' END,
    CASE WHEN t.price_change IS NOT NULL AND n.price_change IS NULL THEN 'price_change' END,
    CASE WHEN t.monthly_fee IS NOT NULL AND n.monthly_fee IS NULL THEN 'monthly_fee' END,
    CASE WHEN t.monthly_cost IS NOT NULL AND n.monthly_cost IS NULL THEN 'monthly_cost' END,
    CASE WHEN t.year_built IS NOT NULL AND n.year_built IS NULL THEN 'year_built' END,
    CASE WHEN t.sold_date IS NOT NULL AND n.sold_date IS NULL THEN 'sold_date' END) AS rejected
FROM typed AS n JOIN stored_sales AS t USING (row_id)
