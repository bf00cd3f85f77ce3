-- uses: _valid
, per_id AS (
  SELECT row_id, batch_id, arg_min(sales, received_at) AS sales, arg_min(profit, received_at) AS profit
  FROM flagged WHERE is_valid GROUP BY 1, 2
),
marked AS (
  SELECT *, batch_id = min(batch_id) OVER (PARTITION BY row_id) AS is_new FROM per_id
),
totals AS (
  SELECT batch_id, count(*) AS total_rows, count(*) FILTER (WHERE NOT is_valid) AS invalid_rows
  FROM flagged GROUP BY 1
),
nb AS (
  SELECT batch_id, count(*) AS valid_ids, count(*) FILTER (WHERE NOT is_new) AS already_loaded,
         count(*) FILTER (WHERE is_new) AS new_facts,
         sum(sales) FILTER (WHERE is_new)::DECIMAL(20,4) AS new_sales,
         sum(profit) FILTER (WHERE is_new)::DECIMAL(20,4) AS new_profit
  FROM marked GROUP BY 1
)
SELECT t.batch_id, t.total_rows, t.invalid_rows, coalesce(nb.valid_ids, 0) AS valid_ids,
       coalesce(nb.already_loaded, 0) AS already_loaded, coalesce(nb.new_facts, 0) AS new_facts,
       nb.new_sales, nb.new_profit
FROM totals t LEFT JOIN nb ON t.batch_id = nb.batch_id
