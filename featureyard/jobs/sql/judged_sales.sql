-- uses: read_sales_csv
-- Typed sales with their floor, and the number of the first cleaning rule that each breaks.
SELECT *,
    CASE WHEN street_name = 'Adresssaknas' THEN 2
         WHEN street_no > 300 THEN 3
         WHEN list_count([area, street_name, floor_text]) + list_count([sqm, rooms, price, year_built])
             + list_count([sold_date]) <= 6 THEN 4
         WHEN floor_text IS NULL OR year_built IS NULL THEN 5
         WHEN floor_no IS NULL THEN 6
         WHEN floor_no > 36 THEN 7
         WHEN year_built < 1850 THEN 8
         WHEN sold_date < DATE '2012-01-01' THEN 9 END AS rule_no
FROM (
    SELECT *, try_cast(regexp_extract(
        regexp_replace(replace(regexp_replace(floor_text, 'tr| ', '', 'g'), '½', '.5'), '^BV$', '0'),
        '^[+-]?[0-9]*[.]?[0-9]+$') AS DOUBLE) AS floor_no
    FROM read_sales_csv
)
