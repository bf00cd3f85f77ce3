-- uses: _star
SELECT calendar_year, monthname(make_date(calendar_year, month_num, 1)) AS month_name, total_sales,
       prev AS prev_month_sales,
       round((100 * (total_sales - prev) / NULLIF(prev, 0))::DECIMAL(38,10), 2)::DOUBLE AS mom_growth_pct
FROM (
  SELECT calendar_year, month_num, total_sales,
         lag(total_sales) OVER (ORDER BY calendar_year, month_num) AS prev
  FROM (SELECT calendar_year, month_num, sum(sales)::DECIMAL(20,4) AS total_sales FROM f GROUP BY 1, 2)
) ORDER BY calendar_year, month_num
