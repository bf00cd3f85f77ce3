-- uses: _prepared
SELECT state, sum(sales)::DECIMAL(28,7) AS total_sales FROM p WHERE state IS NOT NULL GROUP BY 1 ORDER BY total_sales DESC, state LIMIT 10
