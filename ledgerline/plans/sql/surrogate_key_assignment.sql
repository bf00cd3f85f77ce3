-- uses: _star
SELECT customer_id, row_number() OVER (ORDER BY first_batch_id, customer_id)::BIGINT AS customer_key,
       first_batch_id
FROM (SELECT customer_id, min(batch_id) AS first_batch_id FROM valid GROUP BY 1)
