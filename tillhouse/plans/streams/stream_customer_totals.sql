-- uses: lines
SELECT customer_id, currency, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  coalesce(sum(net), 0)::DOUBLE AS spend, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
  first(order_id ORDER BY order_ts DESC, order_id DESC) FILTER (order_ts IS NOT NULL) AS last_order_id
FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
