-- uses: monthly_economy
SELECT month_start, max(month_value) FILTER (series_name = 'gdp') AS gdp,
    max(month_value) FILTER (series_name = 'unemployment') AS unemployment,
    max(month_value) FILTER (series_name = 'interest_rate') AS interest_rate
FROM monthly_economy GROUP BY month_start
