-- uses: _star
SELECT region, category, sum(sales)::DECIMAL(20,4) AS total_sales, sum(profit)::DECIMAL(20,4) AS total_profit
FROM f GROUP BY region, category ORDER BY total_profit DESC
