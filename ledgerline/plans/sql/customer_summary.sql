-- uses: _star
, agg AS (
  SELECT customer_id, count(DISTINCT order_id) AS num_orders, count(*) AS num_lines,
         sum(sales)::DECIMAL(20,4) AS total_sales, sum(profit)::DECIMAL(20,4) AS total_profit,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM f GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.segment,
       coalesce(a.num_orders, 0)::BIGINT AS num_orders, coalesce(a.num_lines, 0)::BIGINT AS num_lines,
       a.total_sales, a.total_profit, a.first_order_date, a.last_order_date,
       CASE WHEN a.num_orders = 1 THEN 'One-Time Customer' WHEN a.num_orders > 1 THEN 'Repeat Customer' END
         AS customer_type,
       round((a.total_sales / NULLIF(a.num_orders, 0))::DECIMAL(38,10), 2)::DOUBLE AS avg_order_value
FROM cust c LEFT JOIN agg a ON c.customer_id = a.customer_id
