-- uses: lines, silver_returns
SELECT order_id, product_id, r.n AS return_count, coalesce(l.n, 0) AS line_count,
  r.total::DOUBLE AS refunded, l.total::DOUBLE AS paid,
  CASE WHEN l.n IS NULL THEN 'no_line' WHEN r.known < r.n OR l.known < l.n THEN 'unknown'
       WHEN r.total > l.total THEN 'over' WHEN r.total = l.total THEN 'full' ELSE 'partial' END AS status
FROM (
  SELECT order_id, product_id, count(*) AS n, count(refund_amount) AS known, sum(refund_amount) AS total
  FROM silver_returns GROUP BY ALL) r
LEFT JOIN (SELECT order_id, product_id, count(*) AS n, count(net) AS known, sum(net) AS total FROM lines GROUP BY ALL) l
  USING (order_id, product_id)
