-- uses: _star
SELECT CASE WHEN n = 1 THEN 'One-Time Customer' ELSE 'Repeat Customer' END AS customer_type,
       count(*) AS num_customers
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM f GROUP BY 1) GROUP BY 1
