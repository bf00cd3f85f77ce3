-- uses: _star
, q AS (SELECT customer_id, date_trunc('quarter', order_date)::DATE AS quarter, sales FROM f),
first AS (SELECT customer_id, min(quarter) AS cohort_quarter FROM q GROUP BY 1),
cohorts AS (SELECT cohort_quarter, count(*) AS customers FROM first GROUP BY 1),
grid AS (
  SELECT cohort_quarter, customers,
         unnest(generate_series(cohort_quarter, (SELECT max(quarter) FROM q), INTERVAL 3 MONTH))::DATE AS quarter
  FROM cohorts
),
active AS (
  SELECT cohort_quarter, quarter, count(DISTINCT customer_id) AS n, sum(sales) AS sales
  FROM q JOIN first USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_quarter, date_diff('quarter', cohort_quarter, quarter)::INT AS quarters_since, customers,
       coalesce(n, 0) AS active_customers, coalesce(sales, 0)::DECIMAL(20,4) AS sales,
       coalesce(n, 0) / customers AS retention
FROM grid LEFT JOIN active USING (cohort_quarter, quarter)
