-- uses: build_housing_features
SELECT row_id, row_no, split_name,
    CASE WHEN split_name = 'train'
         THEN CAST(ntile(5) OVER (PARTITION BY split_name ORDER BY row_id) - 1 AS INTEGER) END AS fold,
    price
FROM (
    SELECT row_id, price, row_number() OVER (ORDER BY row_id) AS row_no,
        CASE WHEN row_number() OVER (ORDER BY row_id DESC) <= ceil(count(*) OVER () / 5)
             THEN 'test' ELSE 'train' END AS split_name
    FROM build_housing_features WHERE price IS NOT NULL AND (lat <> 0 OR lon <> 0)
)
