-- uses: _star
, months AS (
  SELECT unnest(generate_series(min(date_trunc('month', order_date)), max(date_trunc('month', order_date)), INTERVAL 1 MONTH))::DATE AS month
  FROM f
)
SELECT (month - INTERVAL 11 MONTH)::DATE AS period_start, last_day(month) AS period_end,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       sum(sales)::DECIMAL(20,4) AS total_sales, sum(profit)::DECIMAL(20,4) AS total_profit,
       round((100 * sum(profit) / NULLIF(sum(sales), 0))::DECIMAL(38,10), 2)::DOUBLE AS margin_pct,
       round((sum(sales) / NULLIF(count(DISTINCT order_id), 0))::DECIMAL(38,10), 2)::DOUBLE AS avg_order_value
FROM months LEFT JOIN f ON order_date >= month - INTERVAL 11 MONTH AND order_date <= last_day(month)
GROUP BY month
