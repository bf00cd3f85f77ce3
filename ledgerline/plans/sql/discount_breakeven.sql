-- uses: _prepared
, lv AS (
  SELECT sub_category, discount, avg(profit::DOUBLE) AS a, count(*) AS n FROM p
  WHERE discount IS NOT NULL AND profit IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2
),
be AS (SELECT sub_category, min(discount) FILTER (WHERE a < 0) AS b FROM lv GROUP BY 1)
SELECT lv.sub_category, be.b AS breakeven_discount, max(CASE WHEN lv.discount = be.b THEN lv.a END) AS avg_profit_at_breakeven,
       coalesce(sum(CASE WHEN lv.discount >= be.b THEN lv.n END), 0)::BIGINT AS lines_at_or_above,
       sum(lv.n)::BIGINT AS lines
FROM lv JOIN be ON lv.sub_category = be.sub_category GROUP BY lv.sub_category, be.b
