-- uses: _star
SELECT * FROM (
  SELECT category, product_name, total_revenue,
         row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_name)::INT AS product_rank
  FROM (SELECT category, product_name, sum(sales)::DECIMAL(20,4) AS total_revenue FROM f GROUP BY 1, 2)
) WHERE product_rank <= 5
