-- uses: cleaned_return_rows
SELECT DISTINCT feed, record_id, if(order_id IS NULL, 'missing_order_id', fault) AS cause, order_id, file_path,
  ingested_at
FROM (
  SELECT 'order_items' AS feed, record_id, order_id, file_path, ingested_at,
    if(item_seq IS NULL, 'missing_item_seq', NULL) AS fault
  FROM raw_order_items
  UNION ALL
  SELECT 'order_shipments', record_id, order_id, file_path, ingested_at,
    if(shipment_id IS NULL, 'missing_shipment_id', NULL)
  FROM raw_shipments
  UNION ALL
  SELECT 'order_returns', record_id, order_id, file_path, ingested_at,
    CASE WHEN return_ts_text IS NULL THEN 'missing_return_ts' WHEN return_ts IS NULL THEN 'bad_return_ts' END
  FROM cleaned_return_rows)
WHERE order_id IS NULL OR fault IS NOT NULL
