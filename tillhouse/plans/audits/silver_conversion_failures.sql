-- uses: cleaned_line_rows, cleaned_shipment_rows, cleaned_return_rows
WITH outcomes AS (
  SELECT *, CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing' WHEN lost
    THEN 'failed' ELSE 'converted' END AS outcome,
    count(*) OVER (PARTITION BY feed, column_name, text) AS n
  FROM (
    SELECT 'order_items' AS feed, 'quantity' AS column_name, record_id, quantity_text AS text, quantity IS NULL AS lost
    FROM cleaned_line_rows
    UNION SELECT 'order_items', 'unit_price', record_id, price_text, unit_price IS NULL FROM cleaned_line_rows
    UNION SELECT 'order_items', 'discount_pct', record_id, discount_text, discount_pct IS NULL FROM cleaned_line_rows
    UNION SELECT 'order_shipments', 'order_dt', record_id, r.order_dt, c.order_dt IS NULL
          FROM raw_shipments r JOIN cleaned_shipment_rows c USING (record_id)
    UNION SELECT 'order_returns', 'order_dt', record_id, order_dt_text, order_dt IS NULL FROM cleaned_return_rows
    UNION SELECT 'order_returns', 'return_ts', record_id, return_ts_text, return_ts IS NULL FROM cleaned_return_rows)
)
SELECT feed, column_name, count(outcome) AS records, count(*) FILTER (outcome = 'missing') AS missing,
  count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'converted') AS converted,
  first(text ORDER BY n DESC, text) FILTER (outcome = 'failed') AS commonest_failure
FROM (VALUES ('order_items', 'quantity'), ('order_items', 'unit_price'), ('order_items', 'discount_pct'),
  ('order_shipments', 'order_dt'), ('order_returns', 'order_dt'), ('order_returns', 'return_ts')) c(feed, column_name)
LEFT JOIN outcomes USING (feed, column_name)
GROUP BY ALL
