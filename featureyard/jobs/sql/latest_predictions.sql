-- uses: log_entries
SELECT model_version,
    CAST(row_number() OVER (PARTITION BY model_version ORDER BY logged_at DESC, log_id DESC) AS INTEGER) AS place,
    log_id, logged_at, prediction, label_text
FROM log_entries WHERE logged_at IS NOT NULL QUALIFY place <= 5
