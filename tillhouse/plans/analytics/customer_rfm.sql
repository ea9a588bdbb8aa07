-- uses: lines
SELECT customer_id, currency, recency_days, order_count, net::DOUBLE AS spend,
  (1 + 5 * (rank() OVER (w ORDER BY recency_days DESC) - 1) // count(*) OVER w)::INT AS recency_score,
  (1 + 5 * (rank() OVER (w ORDER BY order_count) - 1) // count(*) OVER w)::INT AS frequency_score,
  (1 + 5 * (rank() OVER (w ORDER BY net) - 1) // count(*) OVER w)::INT AS spend_score
FROM (
  SELECT customer_id, currency, (max(max(dt)) OVER () - max(dt))::INT AS recency_days,
    count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0) AS net
  FROM lines WHERE customer_id IS NOT NULL AND dt IS NOT NULL GROUP BY customer_id, currency)
WINDOW w AS (PARTITION BY currency)
