-- uses: _prepared
, t AS (
  SELECT sum(sales) AS s, sum(profit) AS p, count(DISTINCT order_id) AS o, sum(quantity) AS q,
         sum(shipping_days) AS d, count(shipping_days) AS dn
  FROM p
),
r AS (SELECT *, (abs(d) * 10) // dn AS q10, (abs(d) * 10) % dn AS r10 FROM t)
SELECT 'Total Revenue' AS metric, '$' || format('{:,.2f}', round_even(s, 2)) AS value FROM t
UNION ALL SELECT 'Total Profit', '$' || format('{:,.2f}', round_even(p, 2)) FROM t
UNION ALL SELECT 'Overall Profit Margin', format('{:.2f}', round_even(100 * p / s, 2)) || '%' FROM t
UNION ALL SELECT 'Total Orders', format('{:,}', o) FROM t
UNION ALL SELECT 'Units Sold', format('{:,}', q) FROM t
UNION ALL SELECT 'Avg Shipping Time',
  format('{:.1f}', sign(d) * (q10 + CASE WHEN 2 * r10 > dn OR (2 * r10 = dn AND q10 % 2 = 1) THEN 1 ELSE 0 END) / 10.0)
    || ' Days' FROM r
