-- Shared CTE: one row per row id, its earliest-received copy.
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at) AS rn FROM order_lines
  ) WHERE rn = 1
)
