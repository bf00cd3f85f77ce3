-- uses: _star
SELECT sales_key, order_id, order_date, customer_name, segment, product_name, category, sub_category,
       city, state, ship_mode, sales, quantity, discount, profit
FROM f
