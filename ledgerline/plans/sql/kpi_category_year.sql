-- uses: _star
SELECT category, calendar_year,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units,
       sum(sales)::DECIMAL(20,4) AS total_sales,
       sum(profit)::DECIMAL(20,4) AS total_profit,
       round((100 * sum(profit) / NULLIF(sum(sales), 0))::DECIMAL(38,10), 2)::DOUBLE AS margin_pct,
       round(avg(discount)::DECIMAL(38,10), 3)::DOUBLE AS avg_discount
FROM f GROUP BY category, calendar_year
