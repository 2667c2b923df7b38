-- uses: log_entries
WITH usable AS (
    SELECT log_id, model_version, logged_label AS actual, prediction AS predicted
    FROM log_entries WHERE logged_label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
    SELECT DISTINCT model_version, unnest([actual, predicted]) AS class FROM usable
), cells AS (
    SELECT model_version, a.class AS actual, p.class AS predicted FROM classes AS a JOIN classes AS p USING (model_version)
)
SELECT model_version, actual, predicted, count(log_id) AS entries
FROM cells LEFT JOIN usable USING (model_version, actual, predicted) GROUP BY ALL
