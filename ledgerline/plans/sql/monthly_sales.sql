-- uses: _prepared
SELECT year_month, sum(sales)::DECIMAL(28,7) AS total_sales FROM p WHERE year_month IS NOT NULL GROUP BY 1 ORDER BY 1
