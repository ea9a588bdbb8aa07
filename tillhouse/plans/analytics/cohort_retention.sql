-- uses: lines
WITH activity AS (
  SELECT DISTINCT customer_id, month_start, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
  FROM lines WHERE customer_id IS NOT NULL AND dt IS NOT NULL
)
SELECT g.cohort_month, months_since, cohort_size, count(customer_id) AS active_customers,
  active_customers / cohort_size AS retention
FROM (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
    unnest(generate_series(0, date_diff('month', cohort_month,
      (SELECT max(month_start) FROM activity))))::INT AS months_since
  FROM activity GROUP BY cohort_month) g
LEFT JOIN activity a
  ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, a.month_start) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
