-- uses: encode_passengers passenger_feature_view
-- By brute force: every passenger is compared with every model row.
WITH nearest AS (
    SELECT q.passenger_id, min_by(m.survived, (
        round(list_sum(list_transform(
            [q.pclass - m.pclass, q.sex - m.sex, q.age - m.age, q.sibsp - m.sibsp, q.parch - m.parch,
             q.fare - m.fare, q.embarked - m.embarked], lambda gap: gap * gap)), 8),
        m.passenger_id), 5) AS labels
    FROM encode_passengers AS q, passenger_feature_view AS m
    WHERE q.error IS NULL AND q.age IS NOT NULL GROUP BY q.passenger_id
)
SELECT passenger_id, CAST(list_avg(labels) > 0.5 AS INTEGER) AS prediction,
    ['Died', 'Survived'][prediction + 1] AS outcome, survived, prediction = survived AS correct
FROM encode_passengers LEFT JOIN nearest USING (passenger_id)
