-- Shared CTEs: the star schema's final content derived directly from the
-- delivered order lines. A line is valid when every business column is
-- present and text fits the staging limits; a fact is the earliest-received
-- valid row of its row id; a customer keeps the name and segment of its
-- first batch.
WITH valid AS (
  SELECT * FROM order_lines
  WHERE row_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
    AND ship_mode IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    AND country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
    AND region IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    AND product_name IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
    AND profit IS NOT NULL
    AND length(order_id) <= 20 AND length(customer_id) <= 20 AND length(region) <= 20
    AND length(ship_mode) <= 30 AND length(segment) <= 30 AND length(product_id) <= 30
    AND length(category) <= 30 AND length(sub_category) <= 30
    AND length(country) <= 50 AND length(city) <= 50 AND length(state) <= 50
    AND length(postal_code) <= 10 AND length(customer_name) <= 100 AND length(product_name) <= 255
),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at) AS rn FROM valid
  ) WHERE rn = 1
),
cust AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT customer_id, customer_name, segment,
           row_number() OVER (PARTITION BY customer_id ORDER BY batch_id, customer_name, segment) AS rn
    FROM valid
  ) WHERE rn = 1
),
f AS (
  SELECT fact.row_id AS sales_key, fact.order_id, fact.order_date, fact.ship_date, fact.ship_mode,
         fact.customer_id, cust.customer_name, cust.segment,
         fact.country, fact.city, fact.state, fact.postal_code, fact.region,
         fact.product_id, fact.category, fact.sub_category, fact.product_name,
         fact.sales, fact.quantity, fact.discount, fact.profit,
         year(fact.order_date) AS calendar_year, month(fact.order_date) AS month_num
  FROM fact JOIN cust ON fact.customer_id = cust.customer_id
)
