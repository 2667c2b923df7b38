-- uses: build_housing_features
SELECT *, replace(format('{:,}', CAST(trunc(round(price, 4)) AS BIGINT)), ',', '.') || ' SEK' AS price_text
FROM (
    SELECT row_id, CAST(round_even(street_no * 300, 0) AS INTEGER) AS street_no, sqm * 790 + 10 AS sqm,
        price * 69850000 + 150000 AS price,
        CASE WHEN located THEN lat * (60.2e0 - 58.8e0) + 58.8 END AS lat,
        CASE WHEN located THEN lon * (19.1e0 - 17.5e0) + 17.5 END AS lon
    FROM build_housing_features
)
