-- Each entry of the prediction log once, with its label and time read where they are readable.
SELECT DISTINCT *,
    CASE WHEN regexp_full_match(label_text, '[0-9]{1,9}') THEN CAST(label_text AS INTEGER) END AS logged_label,
    CASE WHEN regexp_full_match(logged_text, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
         THEN try_strptime(logged_text, '%m/%d/%Y, %H:%M:%S') END AS logged_at
FROM prediction_log
