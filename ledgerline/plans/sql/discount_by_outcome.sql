-- uses: _star
SELECT CASE WHEN profit < 0 THEN 'Loss-Making' ELSE 'Profitable' END AS order_outcome,
       count(*) AS num_order_lines,
       round(avg(discount)::DECIMAL(38,10), 3)::DOUBLE AS avg_discount
FROM f GROUP BY 1
