-- uses: first_lines, surviving_shipments, surviving_returns, silver_quarantine
SELECT feed, file_path, count(*) AS bronze_rows, count(*) - count(DISTINCT record_id) AS replayed,
  count(DISTINCT record_id) FILTER (cause IS NOT NULL) AS rejected,
  count(DISTINCT record_id) FILTER (cause IS NULL AND NOT wins) AS superseded,
  count(DISTINCT record_id) FILTER (wins) AS in_gold
FROM (
  SELECT 'order_items' AS feed, file_path, record_id, record_id IN (SELECT record_id FROM first_lines) AS wins
  FROM raw_order_items
  UNION ALL
  SELECT 'order_shipments', file_path, record_id, record_id IN (SELECT record_id FROM surviving_shipments)
  FROM raw_shipments
  UNION ALL
  SELECT 'order_returns', file_path, record_id, record_id IN (SELECT record_id FROM surviving_returns)
  FROM raw_returns)
LEFT JOIN silver_quarantine USING (feed, file_path, record_id)
GROUP BY ALL
