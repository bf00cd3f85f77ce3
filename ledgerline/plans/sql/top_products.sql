-- uses: _star
SELECT product_name, sum(sales)::DECIMAL(20,4) AS total_revenue FROM f
GROUP BY product_name ORDER BY total_revenue DESC, product_name LIMIT 5
