SELECT *, (sum(inserts - deletes) OVER (PARTITION BY feed ORDER BY commit_version))::BIGINT AS table_rows
FROM (
  SELECT feed, commit_version, max(commit_timestamp) AS committed_at,
    count(*) FILTER (change_type = 'insert') AS inserts, count(*) FILTER (change_type = 'update_preimage') AS preimages,
    count(*) FILTER (change_type = 'update_postimage') AS postimages,
      count(*) FILTER (change_type = 'delete') AS deletes,
    count(*) - count(k) AS null_key_rows, count(DISTINCT k) FILTER (n > 1) AS repeated_keys
  FROM (
    SELECT *, count(*) OVER (PARTITION BY feed, commit_version, change_type, k) AS n
    FROM (
      SELECT 'order_items' AS feed, order_id || '/' || item_seq AS k, change_type, commit_version, commit_timestamp
      FROM order_item_changes
      UNION ALL SELECT 'order_shipments', order_id || '/' || shipment_id, change_type, commit_version, commit_timestamp
      FROM shipment_changes
      UNION ALL SELECT 'order_returns', order_id || '/' || return_ts, change_type, commit_version, commit_timestamp
      FROM return_changes))
  GROUP BY ALL)
