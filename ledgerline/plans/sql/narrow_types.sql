-- uses: _prepared
, b AS (
  SELECT min(quantity) AS q0, max(quantity) AS q1, min(shipping_days) AS s0, max(shipping_days) AS s1,
         min(order_month) AS m0, max(order_month) AS m1, min(order_year) AS y0, max(order_year) AS y1,
         max(abs(profit_margin::FLOAT::DOUBLE - profit_margin)) AS err
  FROM p
)
SELECT 'quantity' AS column_name, 'int' AS from_type,
       CASE WHEN q0 >= -128 AND q1 <= 127 THEN 'tinyint' WHEN q0 >= -32768 AND q1 <= 32767 THEN 'smallint' ELSE 'int' END AS to_type FROM b
UNION ALL SELECT 'shipping_days', 'int',
       CASE WHEN s0 >= -128 AND s1 <= 127 THEN 'tinyint' WHEN s0 >= -32768 AND s1 <= 32767 THEN 'smallint' ELSE 'int' END FROM b
UNION ALL SELECT 'order_month', 'int',
       CASE WHEN m0 >= -128 AND m1 <= 127 THEN 'tinyint' WHEN m0 >= -32768 AND m1 <= 32767 THEN 'smallint' ELSE 'int' END FROM b
UNION ALL SELECT 'order_year', 'int',
       CASE WHEN y0 >= -128 AND y1 <= 127 THEN 'tinyint' WHEN y0 >= -32768 AND y1 <= 32767 THEN 'smallint' ELSE 'int' END FROM b
UNION ALL SELECT 'profit_margin', 'double', CASE WHEN err IS NULL OR err <= 0.0005 THEN 'float' ELSE 'double' END FROM b
