-- uses: _star
SELECT region, category, sum(sales)::DECIMAL(20,4) AS total_sales FROM f GROUP BY region, category
