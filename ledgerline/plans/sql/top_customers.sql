-- uses: _star
SELECT customer_id, customer_name, segment, total_spend,
       rank() OVER (ORDER BY total_spend DESC)::INT AS spend_rank
FROM (
  SELECT customer_id, any_value(customer_name) AS customer_name, any_value(segment) AS segment,
         sum(sales)::DECIMAL(20,4) AS total_spend
  FROM f GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10
)
