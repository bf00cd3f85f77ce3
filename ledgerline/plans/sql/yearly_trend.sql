-- uses: _star
SELECT calendar_year, sum(sales)::DECIMAL(20,4) AS total_sales, sum(profit)::DECIMAL(20,4) AS total_profit
FROM f GROUP BY 1 ORDER BY 1
