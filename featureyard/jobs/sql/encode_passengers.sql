SELECT *,
    CASE WHEN embarked IS NULL THEN 'embarked' WHEN sex IS NULL THEN 'sex' WHEN pclass IS NULL THEN 'pclass'
         WHEN sibsp IS NULL THEN 'sibsp' WHEN parch IS NULL THEN 'parch' WHEN fare IS NULL THEN 'fare' END AS error
FROM (
    SELECT passenger_id, CASE WHEN survived IN (0, 1) THEN survived END AS survived, pclass,
        CASE WHEN sex IN ('male', '0') THEN 0 WHEN sex IN ('female', '1') THEN 1 END AS sex,
        CASE WHEN isfinite(age) THEN try_cast(round_even(age, 0) AS INTEGER) END AS age, sibsp, parch,
        CASE WHEN isfinite(fare) THEN fare END AS fare,
        CASE WHEN embarked IN ('S', 'Southampton', '0') THEN 0 WHEN embarked IN ('C', 'Cherbourg', '1') THEN 1
             WHEN embarked IN ('Q', 'Queenstown', '2') THEN 2 END AS embarked
    FROM passengers
)
