-- uses: _prepared
SELECT sub_category, sum(profit)::DECIMAL(28,7) AS total_profit FROM p WHERE sub_category IS NOT NULL GROUP BY 1 ORDER BY 2
