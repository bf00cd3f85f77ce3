-- uses: _star
SELECT calendar_year::INT AS order_year, count(*) AS fact_count, sum(sales)::DECIMAL(20,4) AS total_sales,
       min(year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS min_order_date_key,
       max(year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS max_order_date_key
FROM f GROUP BY 1
