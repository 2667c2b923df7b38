-- uses: log_entries
SELECT DISTINCT model_version, log_date, count(*) OVER (PARTITION BY model_version, log_date) AS entries,
    count(*) FILTER (logged_label = 0 AND prediction = 0) OVER so_far AS true_neg,
    count(*) FILTER (logged_label = 0 AND prediction = 1) OVER so_far AS false_pos,
    count(*) FILTER (logged_label = 1 AND prediction = 0) OVER so_far AS false_neg,
    count(*) FILTER (logged_label = 1 AND prediction = 1) OVER so_far AS true_pos,
    avg(CAST(logged_label = prediction AS INTEGER)) OVER so_far AS accuracy,
    min(prediction) OVER so_far < max(prediction) OVER so_far AS published
FROM (SELECT *, CAST(logged_at AS DATE) AS log_date FROM log_entries)
WHERE prediction IN (0, 1) AND label_text IN ('0', '1') AND log_date IS NOT NULL
WINDOW so_far AS (PARTITION BY model_version ORDER BY log_date)
