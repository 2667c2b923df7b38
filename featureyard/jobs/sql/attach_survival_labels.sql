-- uses: log_entries
SELECT log_id, passenger_id, model_version, prediction, survived, prediction = survived AS correct, logged_label,
    logged_label <> survived AS label_differs
FROM log_entries LEFT JOIN passengers USING (passenger_id)
