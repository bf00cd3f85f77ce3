-- uses: _prepared
, br AS (
  SELECT segment, profit::DECIMAL(18,7) AS v, row_number() OVER (PARTITION BY segment ORDER BY profit) - 1 AS rk,
         count(*) OVER (PARTITION BY segment) AS n
  FROM p WHERE profit IS NOT NULL AND segment IS NOT NULL
),
bq AS (
  SELECT segment, max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END) + ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.25 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.25 * (n - 1))) THEN v END)) AS q1,
         max(CASE WHEN rk = floor((0.5 * (n - 1))) THEN v END) + ((0.5 * (n - 1)) - floor((0.5 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.5 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.5 * (n - 1))) THEN v END)) AS median,
         max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END) + ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) * (max(CASE WHEN rk = least(floor((0.75 * (n - 1))) + 1, n - 1) THEN v END) - max(CASE WHEN rk = floor((0.75 * (n - 1))) THEN v END)) AS q3,
         count(*) AS lines
  FROM br GROUP BY segment, n
),
bw AS (
  SELECT bq.segment, min(br.v) FILTER (WHERE br.v >= bq.q1 - 1.5 * (bq.q3 - bq.q1)) AS wl,
         max(br.v) FILTER (WHERE br.v <= bq.q3 + 1.5 * (bq.q3 - bq.q1)) AS wh
  FROM bq JOIN br ON bq.segment = br.segment GROUP BY bq.segment
)
SELECT bq.segment, bq.q1::DOUBLE AS q1, bq.median::DOUBLE AS median, bq.q3::DOUBLE AS q3,
       bw.wl::DOUBLE AS whisker_low, bw.wh::DOUBLE AS whisker_high,
       (SELECT count(*) FROM br WHERE br.segment = bq.segment AND (br.v < bw.wl OR br.v > bw.wh)) AS outliers,
       bq.lines
FROM bq JOIN bw ON bq.segment = bw.segment
