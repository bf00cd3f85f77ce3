SELECT * FROM order_lines ORDER BY row_id, received_at LIMIT 5
