-- uses: _star
, per_customer AS (
  SELECT customer_id, any_value(customer_name) AS customer_name, any_value(segment) AS segment,
         sum(profit)::DECIMAL(20,4) AS customer_profit
  FROM f GROUP BY customer_id
),
per_segment AS (
  SELECT segment, sum(customer_profit) AS seg_total, count(*) AS seg_n FROM per_customer GROUP BY segment
)
SELECT c.customer_id, c.customer_name, c.segment, c.customer_profit
FROM per_customer c JOIN per_segment s ON c.segment = s.segment
WHERE c.customer_profit * s.seg_n > s.seg_total
