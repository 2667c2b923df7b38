-- uses: load_flower_features
-- By brute force: every unlabelled flower is compared with every labelled one.
WITH nearest AS (
    SELECT q.reading_id, unnest(min_by(m.variety, (
        round(pow(q.sepal_length - m.sepal_length, 2) + pow(q.sepal_width - m.sepal_width, 2)
            + pow(q.petal_length - m.petal_length, 2) + pow(q.petal_width - m.petal_width, 2), 8),
        m.reading_id), 5)) AS prediction
    FROM load_flower_features AS q, load_flower_features AS m
    WHERE q.variety IS NULL AND m.variety IS NOT NULL GROUP BY q.reading_id
), winners AS (
    SELECT reading_id, prediction, count(*) AS votes FROM nearest GROUP BY reading_id, prediction
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY votes DESC, prediction) = 1
)
SELECT reading_id, prediction, CAST(coalesce(votes, 0) AS INTEGER) AS votes
FROM load_flower_features LEFT JOIN winners USING (reading_id) WHERE variety IS NULL
