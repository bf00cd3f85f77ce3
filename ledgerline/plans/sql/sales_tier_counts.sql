-- uses: _prepared
SELECT t.sales_tier, coalesce(c.lines, 0) AS lines
FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2)) AS t(sales_tier, pos)
LEFT JOIN (SELECT sales_tier, count(*) AS lines FROM p WHERE sales_tier IS NOT NULL GROUP BY 1) c
  ON t.sales_tier = c.sales_tier
ORDER BY t.pos
