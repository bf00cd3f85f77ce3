-- One row per (column, rule) over every delivered row.
SELECT 'row_id' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE row_id IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'order_date' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'ship_date' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE ship_date IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'ship_mode' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE ship_mode IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'customer_id' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'customer_name' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE segment IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'country' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE country IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'city' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE city IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'state' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE state IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'postal_code' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE postal_code IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'region' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE region IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'category' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE category IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'sub_category' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE sub_category IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'product_name' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE product_name IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE sales IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'discount' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE discount IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'profit' AS column_name, 'not_null' AS rule, NULL::INT AS max_len, count(*) FILTER (WHERE profit IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'order_id', 'max_length', 20, count(*) FILTER (WHERE length(order_id) > 20) FROM order_lines
UNION ALL
SELECT 'ship_mode', 'max_length', 30, count(*) FILTER (WHERE length(ship_mode) > 30) FROM order_lines
UNION ALL
SELECT 'customer_id', 'max_length', 20, count(*) FILTER (WHERE length(customer_id) > 20) FROM order_lines
UNION ALL
SELECT 'customer_name', 'max_length', 100, count(*) FILTER (WHERE length(customer_name) > 100) FROM order_lines
UNION ALL
SELECT 'segment', 'max_length', 30, count(*) FILTER (WHERE length(segment) > 30) FROM order_lines
UNION ALL
SELECT 'country', 'max_length', 50, count(*) FILTER (WHERE length(country) > 50) FROM order_lines
UNION ALL
SELECT 'city', 'max_length', 50, count(*) FILTER (WHERE length(city) > 50) FROM order_lines
UNION ALL
SELECT 'state', 'max_length', 50, count(*) FILTER (WHERE length(state) > 50) FROM order_lines
UNION ALL
SELECT 'postal_code', 'max_length', 10, count(*) FILTER (WHERE length(postal_code) > 10) FROM order_lines
UNION ALL
SELECT 'region', 'max_length', 20, count(*) FILTER (WHERE length(region) > 20) FROM order_lines
UNION ALL
SELECT 'product_id', 'max_length', 30, count(*) FILTER (WHERE length(product_id) > 30) FROM order_lines
UNION ALL
SELECT 'category', 'max_length', 30, count(*) FILTER (WHERE length(category) > 30) FROM order_lines
UNION ALL
SELECT 'sub_category', 'max_length', 30, count(*) FILTER (WHERE length(sub_category) > 30) FROM order_lines
UNION ALL
SELECT 'product_name', 'max_length', 255, count(*) FILTER (WHERE length(product_name) > 255) FROM order_lines
