-- uses: _prepared
SELECT category, 'Sales' AS variable, sum(sales)::DECIMAL(28,7) AS value FROM p WHERE category IS NOT NULL GROUP BY 1
UNION ALL
SELECT category, 'Profit', sum(profit)::DECIMAL(28,7) FROM p WHERE category IS NOT NULL GROUP BY 1
