-- uses: _prepared
SELECT state, total_sales, (total_sales / sum(total_sales) OVER ())::DOUBLE AS share,
       rank() OVER (ORDER BY total_sales DESC)::INT AS sales_rank
FROM (SELECT state, sum(sales)::DECIMAL(28,7) AS total_sales FROM p WHERE state IS NOT NULL GROUP BY 1)
