-- uses: _star
SELECT category,
       CASE WHEN profit < 0 THEN 'Loss' WHEN profit <= 20 THEN 'Low Margin' ELSE 'Healthy Margin' END AS profit_tier,
       count(*) AS num_order_lines
FROM f GROUP BY 1, 2 ORDER BY 1, 2
