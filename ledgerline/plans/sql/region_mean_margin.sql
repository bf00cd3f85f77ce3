-- uses: _prepared
SELECT region, avg(profit_margin) AS mean_profit_margin FROM p WHERE region IS NOT NULL GROUP BY 1
