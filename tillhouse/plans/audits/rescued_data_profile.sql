SELECT feed, field_name, count(DISTINCT record_id) AS records, count(DISTINCT file_path) AS file_count,
  min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (
  SELECT *, unnest(CASE WHEN NOT json_valid(rescued_data) THEN [NULL]
                        WHEN json_type(rescued_data) = 'OBJECT'
                          THEN json_keys(rescued_data) ELSE [NULL] END) AS field_name
  FROM (
    SELECT 'order_items' AS feed, record_id, rescued_data, file_path, ingested_at FROM raw_order_items
    UNION ALL SELECT 'order_shipments', record_id, rescued_data, file_path, ingested_at FROM raw_shipments
    UNION ALL SELECT 'order_returns', record_id, rescued_data, file_path, ingested_at FROM raw_returns)
  WHERE rescued_data IS NOT NULL)
GROUP BY ALL
