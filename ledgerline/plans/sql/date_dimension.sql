-- uses: _star
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date,
       day(d)::INT AS day_num, month(d)::INT AS month_num, monthname(d) AS month_name,
       quarter(d)::INT AS calendar_quarter, year(d)::INT AS calendar_year
FROM (SELECT order_date AS d FROM valid UNION SELECT ship_date FROM valid)
