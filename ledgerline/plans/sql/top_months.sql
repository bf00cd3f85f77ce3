-- uses: _star
SELECT calendar_year, month_name, total_sales, sales_rank FROM (
  SELECT calendar_year, monthname(make_date(calendar_year, month_num, 1)) AS month_name, total_sales,
         rank() OVER (ORDER BY total_sales DESC)::INT AS sales_rank
  FROM (SELECT calendar_year, month_num, sum(sales)::DECIMAL(20,4) AS total_sales FROM f GROUP BY 1, 2)
) WHERE sales_rank <= 5 ORDER BY sales_rank
