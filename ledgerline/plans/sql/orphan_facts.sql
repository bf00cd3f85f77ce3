-- uses: _star
, d_date AS (SELECT order_date AS d FROM valid UNION SELECT ship_date FROM valid),
d_cust AS (SELECT DISTINCT customer_id FROM cust),
d_prod AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM valid),
d_loc AS (SELECT DISTINCT city, state, postal_code, region, country FROM valid),
d_mode AS (SELECT DISTINCT ship_mode FROM valid)
SELECT 'fk_order_date' AS constraint_name,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_date WHERE d = f.order_date)) AS orphans FROM f
UNION ALL SELECT 'fk_ship_date', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_date WHERE d = f.ship_date)) FROM f
UNION ALL SELECT 'fk_customer',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_cust c WHERE c.customer_id = f.customer_id)) FROM f
UNION ALL SELECT 'fk_product',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_prod p WHERE p.product_id = f.product_id
         AND p.product_name = f.product_name AND p.category = f.category AND p.sub_category = f.sub_category)) FROM f
UNION ALL SELECT 'fk_location',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_loc l WHERE l.city = f.city AND l.state = f.state
         AND l.postal_code = f.postal_code AND l.region = f.region AND l.country = f.country)) FROM f
UNION ALL SELECT 'fk_ship_mode',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d_mode m WHERE m.ship_mode = f.ship_mode)) FROM f
