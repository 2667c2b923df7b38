SELECT passenger_id,
    CASE WHEN pclass IS NOT NULL THEN dense_rank() OVER (ORDER BY pclass) - 1 END AS pclass_code,
    CASE WHEN sex IS NOT NULL THEN dense_rank() OVER (ORDER BY sex) - 1 END AS sex_code,
    CASE WHEN sibsp IS NOT NULL THEN dense_rank() OVER (ORDER BY sibsp) - 1 END AS sibsp_code,
    CASE WHEN parch IS NOT NULL THEN dense_rank() OVER (ORDER BY parch) - 1 END AS parch_code,
    CASE WHEN NOT isnan(fare) THEN dense_rank() OVER (ORDER BY fare) - 1 END AS fare_code,
    CASE WHEN embarked IS NOT NULL THEN dense_rank() OVER (ORDER BY embarked) - 1 END AS embarked_code
FROM passengers
