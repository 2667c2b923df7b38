-- uses: clean_sales economy_by_month
SELECT row_id, link, sold_date, price, gdp, unemployment, interest_rate
FROM clean_sales LEFT JOIN economy_by_month ON month_start = date_trunc('month', sold_date)
