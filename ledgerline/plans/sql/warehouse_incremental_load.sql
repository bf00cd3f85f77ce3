-- uses: _star
SELECT sales_key, order_id,
       (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS order_date_key,
       (year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date))::INT AS ship_date_key,
       customer_id, customer_name, segment, product_id, product_name, category, sub_category,
       city, state, postal_code, region, country, ship_mode, sales, quantity, discount, profit
FROM f
