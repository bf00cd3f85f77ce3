-- uses: _valid
, b AS (SELECT DISTINCT batch_id FROM order_lines),
known AS (
  SELECT b.batch_id, v.row_id,
         max_by(struct_pack(d := v.order_date, s := v.sales, p := v.profit), struct_pack(b := v.batch_id, r := v.received_at)) AS k
  FROM b JOIN flagged v ON v.is_valid AND v.batch_id <= b.batch_id
  GROUP BY ALL
)
SELECT batch_id, date_trunc('month', k.d)::DATE AS year_month, count(*) AS known_lines,
       sum(k.s)::DECIMAL(20,4) AS known_sales, sum(k.p)::DECIMAL(20,4) AS known_profit
FROM known GROUP BY ALL
