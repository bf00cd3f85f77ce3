-- uses: _star
, held AS (SELECT DISTINCT order_id, sub_category FROM f),
each AS (SELECT sub_category, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.sub_category AS subcategory_a, b.sub_category AS subcategory_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sub_category < b.sub_category GROUP BY 1, 2
)
SELECT subcategory_a, subcategory_b, orders_together, ea.n AS orders_a, eb.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM f)::DOUBLE / (ea.n * eb.n) AS lift
FROM pairs JOIN each ea ON ea.sub_category = subcategory_a JOIN each eb ON eb.sub_category = subcategory_b
