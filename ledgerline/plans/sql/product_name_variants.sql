-- uses: _star
SELECT product_id, product_name, category, sub_category, first_batch_id, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (
    SELECT product_id, product_name, category, sub_category, min(batch_id) AS first_batch_id, count(*) AS rows
    FROM valid GROUP BY 1, 2, 3, 4)
) WHERE n > 1
