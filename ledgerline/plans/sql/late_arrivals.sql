SELECT batch_id, count(*) AS total_rows,
       count(*) FILTER (WHERE received_at::DATE - coalesce(ship_date, order_date) > 30) AS late_rows,
       max(received_at::DATE - coalesce(ship_date, order_date))::INT AS max_delay_days
FROM order_lines GROUP BY batch_id
