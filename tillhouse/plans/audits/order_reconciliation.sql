-- uses: cleaned_lines, silver_shipments, silver_returns
SELECT order_id, order_date, coalesce(l.n, 0) AS line_count, coalesce(s.n, 0) AS shipment_count,
  coalesce(r.n, 0) AS return_count, first_return_ts,
  coalesce(len([d FOR d IN list_concat(s.dates, r.dates) IF d <> order_date]) > 0, false) AS date_mismatch,
  CASE WHEN l.n IS NULL THEN 'no_order' WHEN s.n IS NULL AND r.n > 0 THEN 'returned_unshipped'
       WHEN s.n IS NULL THEN 'unshipped' WHEN r.n > 0 THEN 'returned' ELSE 'shipped' END AS status
FROM (SELECT order_id, count(*) AS n, min(dt) AS order_date FROM cleaned_lines GROUP BY ALL) l
FULL JOIN (SELECT order_id, count(*) AS n, list(order_dt) AS dates FROM silver_shipments GROUP BY ALL) s
  USING (order_id)
FULL JOIN (
  SELECT order_id, count(*) AS n, list(order_dt) AS dates, min(return_ts) AS first_return_ts
  FROM silver_returns GROUP BY ALL) r USING (order_id)
