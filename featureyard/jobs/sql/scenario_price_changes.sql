-- uses: request_date_scenarios
WITH priced AS (
    SELECT request_id, scenario, scenario_date,
        (0.01 + 0.9 * sqm + 0.02 * sold_date - 0.01 * coalesce(interest_rate, 0)) * 69850000 + 150000 AS price
    FROM request_date_scenarios
)
SELECT p.*, CASE WHEN p.scenario <> 'today' THEN p.price - today.price END AS difference,
    CASE WHEN difference > 0 THEN 'more' WHEN difference <= 0 THEN 'less' END AS verdict
FROM priced AS p JOIN priced AS today ON p.request_id = today.request_id AND today.scenario = 'today'
