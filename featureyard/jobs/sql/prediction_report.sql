-- uses: prediction_confusion
WITH cells AS (
    SELECT *, sum(entries) OVER (PARTITION BY model_version, actual) AS support,
        sum(entries) OVER (PARTITION BY model_version, predicted) AS chosen,
        sum(entries) OVER (PARTITION BY model_version) AS total
    FROM prediction_confusion
), classes AS (
    SELECT model_version, CAST(actual AS VARCHAR) AS class_name, CAST(support AS BIGINT) AS support,
        coalesce(entries / nullif(chosen, 0), 0) AS precision_score,
        coalesce(entries / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        sum(entries) OVER (PARTITION BY model_version) / total AS accuracy
    FROM cells WHERE actual = predicted
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro', CAST(sum(support) AS BIGINT), avg(COLUMNS('_score$')), max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', CAST(sum(support) AS BIGINT), sum(support * COLUMNS('_score$')) / sum(support),
    max(accuracy)
FROM classes GROUP BY model_version
