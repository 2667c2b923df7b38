SELECT sepal_length, sepal_width, petal_length, petal_width, variety, reading_id
FROM flowers
WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
QUALIFY row_number() OVER (
    PARTITION BY sepal_length, sepal_width, petal_length, petal_width ORDER BY measured_at DESC, reading_id DESC) = 1
