-- uses: validate_requests economy_by_month
WITH dated AS (
    SELECT *, unnest(['today', 'in_a_year', 'last_year', 'three_years_ago', 'fixed_date']) AS scenario,
        unnest([asked, asked + 365, asked - 365, asked - 1095, DATE '2022-02-24']) AS scenario_date
    FROM (SELECT *, CAST(requested_at AS DATE) AS asked FROM valuation_requests) JOIN validate_requests USING (request_id)
    WHERE error IS NULL
), shares AS (
    SELECT request_id, scenario, scenario_date, street_key AS street_name, coalesce(agency, 'NoAgency') AS agency,
        street_no / 300 AS street_no, (sqm - 10) / 790 AS sqm, (rooms - 1) / 19 AS rooms,
        (year(scenario_date) + month(scenario_date) / 12 + day(scenario_date) / 365 - 2010) / 15 AS sold_date,
        monthly_fee / 60000 AS monthly_fee, monthly_cost / 20000 AS monthly_cost, (floor_no + 3) / 38 AS floor_no,
        (year_built - 1850) / 173 AS year_built,
        (lat - 58.8) / (60.2e0 - 58.8e0) AS lat, (lon - 17.5) / (19.1e0 - 17.5e0) AS lon,
        (gdp - 505.1) / (630.14e0 - 505.1e0) AS gdp, (unemployment - 6.36) / (8.66e0 - 6.36e0) AS unemployment,
        (interest_rate + 0.5) / (2.64e0 + 0.5e0) AS interest_rate
    FROM dated LEFT JOIN economy_by_month ON month_start = date_trunc('month', scenario_date)
)
-- Multiplying a share by 0 keeps it null where it is missing, which least and greatest would not.
SELECT request_id, scenario, scenario_date, street_name, agency,
    least(greatest(COLUMNS(* EXCLUDE (request_id, scenario, scenario_date, street_name, agency)), 0), 1)
        + 0 * COLUMNS(* EXCLUDE (request_id, scenario, scenario_date, street_name, agency)) AS '\0'
FROM shares
