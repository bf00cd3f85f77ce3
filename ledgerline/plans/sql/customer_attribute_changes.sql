-- uses: _star
SELECT p.customer_id, c.customer_name AS loaded_name, c.segment AS loaded_segment,
       p.customer_name AS other_name, p.segment AS other_segment, p.first_batch_id, p.rows
FROM (SELECT customer_id, customer_name, segment, min(batch_id) AS first_batch_id, count(*) AS rows
      FROM valid GROUP BY 1, 2, 3) p
JOIN cust c ON p.customer_id = c.customer_id
WHERE p.customer_name <> c.customer_name OR p.segment <> c.segment
