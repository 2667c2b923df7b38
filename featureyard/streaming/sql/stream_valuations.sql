-- uses: scenario_price_changes validate_requests
SELECT * FROM scenario_price_changes
UNION ALL BY NAME
SELECT request_id, 'rejected' AS scenario, error FROM validate_requests WHERE error IS NOT NULL
