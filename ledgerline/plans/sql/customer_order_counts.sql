-- uses: _star
SELECT c.customer_id, c.customer_name, c.segment, coalesce(o.n, 0)::BIGINT AS order_count
FROM cust c LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS n FROM f GROUP BY 1) o
  ON c.customer_id = o.customer_id
ORDER BY order_count DESC
