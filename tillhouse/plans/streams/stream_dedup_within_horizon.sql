SELECT * FROM (SELECT DISTINCT record_id, order_id, item_seq, ingested_at FROM raw_order_items)
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
QUALIFY coalesce(
  ingested_at > lag(ingested_at) OVER (PARTITION BY order_id, item_seq ORDER BY ingested_at, record_id)
    + INTERVAL 168 HOUR,
  true)
