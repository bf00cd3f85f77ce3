-- uses: _star
SELECT segment, count(DISTINCT customer_id) AS num_customers, count(DISTINCT order_id) AS num_orders,
       sum(sales)::DECIMAL(20,4) AS total_sales,
       round((sum(sales) / count(DISTINCT order_id))::DECIMAL(38,10), 2)::DOUBLE AS avg_order_value
FROM f GROUP BY segment ORDER BY total_sales DESC
