-- uses: encode_passengers
SELECT min(passenger_id) AS passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked, count(*) AS merged
FROM encode_passengers WHERE error IS NULL AND age IS NOT NULL AND survived IS NOT NULL GROUP BY ALL
