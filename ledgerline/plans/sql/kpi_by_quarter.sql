-- uses: _star
, per_q AS (
  SELECT date_trunc('quarter', order_date)::DATE AS period_start,
         count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_id) AS total_customers,
         sum(sales)::DECIMAL(20,4) AS total_sales,
         sum(profit)::DECIMAL(20,4) AS total_profit
  FROM f GROUP BY 1
),
quarters AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 3 MONTH))::DATE AS period_start
  FROM per_q
)
SELECT q.period_start, (q.period_start + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS period_end,
       coalesce(p.total_orders, 0)::BIGINT AS total_orders,
       coalesce(p.total_customers, 0)::BIGINT AS total_customers,
       p.total_sales, p.total_profit,
       round((100 * p.total_profit / NULLIF(p.total_sales, 0))::DECIMAL(38,10), 2)::DOUBLE AS margin_pct,
       round((p.total_sales / NULLIF(p.total_orders, 0))::DECIMAL(38,10), 2)::DOUBLE AS avg_order_value
FROM quarters q LEFT JOIN per_q p ON q.period_start = p.period_start
