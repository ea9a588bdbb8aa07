-- uses: first_lines
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end, count(*) AS line_count,
  count(DISTINCT order_id) AS order_count
FROM (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_ts) AS session_no
  FROM (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) + INTERVAL 30 MINUTE AS opens
    FROM first_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL))
GROUP BY customer_id, session_no
