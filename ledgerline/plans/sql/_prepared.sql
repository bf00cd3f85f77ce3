-- Shared CTEs: one row per row id (earliest received), exact IQR fences of
-- sales and profit, and the prepared lines (postal code filled, sales and
-- profit capped, features, sales tier from exact 0.33/0.66 quantiles).
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at) AS rn FROM order_lines
  ) WHERE rn = 1
),
sr AS (
  SELECT sales::DECIMAL(18,7) AS v, row_number() OVER (ORDER BY sales) - 1 AS rk,
         count(*) OVER () AS n
  FROM u WHERE sales IS NOT NULL
),
sf AS (
  SELECT q1, q3, (q3 - q1) AS iqr, (q1 - 1.5 * (q3 - q1))::DECIMAL(18,7) AS lo,
         (q3 + 1.5 * (q3 - q1))::DECIMAL(18,7) AS hi
  FROM (SELECT (max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END) + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.25 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q1,
               (max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END) + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.75 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q3 FROM sr GROUP BY n)
),
pr AS (
  SELECT profit::DECIMAL(18,7) AS v, row_number() OVER (ORDER BY profit) - 1 AS rk,
         count(*) OVER () AS n
  FROM u WHERE profit IS NOT NULL
),
pf AS (
  SELECT q1, q3, (q3 - q1) AS iqr, (q1 - 1.5 * (q3 - q1))::DECIMAL(18,7) AS lo,
         (q3 + 1.5 * (q3 - q1))::DECIMAL(18,7) AS hi
  FROM (SELECT (max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END) + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.25 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q1,
               (max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END) + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.75 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q3 FROM pr GROUP BY n)
),
capped AS (
  SELECT u.* EXCLUDE (sales, profit, postal_code, row_id, batch_id, received_at),
         coalesce(u.postal_code, '5401') AS postal_code,
         CASE WHEN u.sales::DECIMAL(18,7) < sf.lo THEN sf.lo WHEN u.sales::DECIMAL(18,7) > sf.hi THEN sf.hi
              ELSE u.sales::DECIMAL(18,7) END AS sales,
         CASE WHEN u.profit::DECIMAL(18,7) < pf.lo THEN pf.lo WHEN u.profit::DECIMAL(18,7) > pf.hi THEN pf.hi
              ELSE u.profit::DECIMAL(18,7) END AS profit
  FROM u, sf, pf
),
tr AS (
  SELECT sales::DECIMAL(18,7) AS v, row_number() OVER (ORDER BY sales) - 1 AS rk,
         count(*) OVER () AS n
  FROM capped WHERE sales IS NOT NULL
),
tiers AS (
  SELECT max(CASE WHEN rk = floor((0.33 * (n - 1))) THEN v END) + ((0.33 * (n - 1)) - floor((0.33 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.33 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.33 * (n - 1))) THEN v END)) AS e1,
         max(CASE WHEN rk = floor((0.66 * (n - 1))) THEN v END) + ((0.66 * (n - 1)) - floor((0.66 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.66 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.66 * (n - 1))) THEN v END)) AS e2
  FROM tr GROUP BY n
),
p AS (
  SELECT order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
         postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
         (ship_date - order_date)::INT AS shipping_days,
         coalesce((profit / NULLIF(sales, 0))::DOUBLE, 0.0) AS profit_margin,
         month(order_date)::INT AS order_month, year(order_date)::INT AS order_year,
         date_trunc('month', order_date)::DATE AS year_month,
         CASE WHEN sales IS NULL THEN NULL WHEN sales <= e1 THEN 'Low' WHEN sales <= e2 THEN 'Medium' ELSE 'High' END
           AS sales_tier
  FROM capped, tiers
)
