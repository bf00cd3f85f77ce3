-- uses: _unique_lines
, sr AS (
  SELECT sales::DECIMAL(18,7) AS v, row_number() OVER (ORDER BY sales) - 1 AS rk,
         count(*) OVER () AS n
  FROM u WHERE sales IS NOT NULL
),
sf AS (
  SELECT q1, q3, (q3 - q1) AS iqr, (q1 - 1.5 * (q3 - q1))::DECIMAL(18,7) AS lo,
         (q3 + 1.5 * (q3 - q1))::DECIMAL(18,7) AS hi
  FROM (SELECT (max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END) + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.25 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q1,
               (max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END) + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.75 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q3 FROM sr GROUP BY n)
),
kept1 AS (SELECT u.* FROM u, sf WHERE u.sales IS NOT NULL AND u.sales BETWEEN sf.lo AND sf.hi),
pr AS (
  SELECT profit::DECIMAL(18,7) AS v, row_number() OVER (ORDER BY profit) - 1 AS rk,
         count(*) OVER () AS n
  FROM kept1 WHERE profit IS NOT NULL
),
pf AS (
  SELECT q1, q3, (q3 - q1) AS iqr, (q1 - 1.5 * (q3 - q1))::DECIMAL(18,7) AS lo,
         (q3 + 1.5 * (q3 - q1))::DECIMAL(18,7) AS hi
  FROM (SELECT (max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END) + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.25 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q1,
               (max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END) + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.75 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END)))::DECIMAL(18,7) AS q3 FROM pr GROUP BY n)
)
SELECT k.* FROM kept1 k, pf WHERE k.profit IS NOT NULL AND k.profit BETWEEN pf.lo AND pf.hi
