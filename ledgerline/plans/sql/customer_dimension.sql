-- uses: _star
-- Keys follow (first batch, customer id) order.
, firsts AS (SELECT customer_id, min(batch_id) AS first_batch FROM valid GROUP BY 1)
SELECT row_number() OVER (ORDER BY fb.first_batch, c.customer_id)::BIGINT AS customer_key,
       c.customer_id, c.customer_name, c.segment
FROM cust c JOIN firsts fb ON c.customer_id = fb.customer_id
