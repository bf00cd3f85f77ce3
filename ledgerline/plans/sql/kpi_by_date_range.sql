-- uses: _star
SELECT DATE '2017-01-01' AS period_start, DATE '2017-12-31' AS period_end,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(sales)::DECIMAL(20,4) AS total_sales,
       sum(profit)::DECIMAL(20,4) AS total_profit,
       round((100 * sum(profit) / NULLIF(sum(sales), 0))::DECIMAL(38,10), 2)::DOUBLE AS margin_pct,
       round((sum(sales) / NULLIF(count(DISTINCT order_id), 0))::DECIMAL(38,10), 2)::DOUBLE AS avg_order_value
FROM f WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
