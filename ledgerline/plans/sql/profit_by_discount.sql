-- uses: _prepared
SELECT discount, avg(profit::DOUBLE) AS avg_profit FROM p WHERE discount IS NOT NULL GROUP BY 1 ORDER BY 1
