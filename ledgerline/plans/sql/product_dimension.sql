-- uses: _star
SELECT row_number() OVER (ORDER BY first_batch, product_id, product_name, category, sub_category)::BIGINT
         AS product_key, product_id, product_name, category, sub_category
FROM (SELECT product_id, product_name, category, sub_category, min(batch_id) AS first_batch
      FROM valid GROUP BY 1, 2, 3, 4)
