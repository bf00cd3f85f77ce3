-- uses: _star
SELECT category, sub_category, total_sales, total_profit,
       round((100 * total_profit / NULLIF(total_sales, 0))::DECIMAL(38,10), 2)::DOUBLE AS margin_pct,
       CASE WHEN total_profit < 0 THEN 'Loss-Making'
            WHEN total_sales > 0 AND total_profit * 100 < total_sales * 10 THEN 'Thin Margin'
            ELSE 'Profitable' END AS margin_tier
FROM (SELECT category, sub_category, sum(sales)::DECIMAL(20,4) AS total_sales,
             sum(profit)::DECIMAL(20,4) AS total_profit FROM f GROUP BY 1, 2)
ORDER BY margin_pct
