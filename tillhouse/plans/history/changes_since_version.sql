SELECT order_id, return_ts, order_dt, reason, return_id, product_id, refund_amount,
  if(change_type = 'delete', 'delete', 'upsert') AS net_change, commit_version AS last_version,
  count(*) OVER (PARTITION BY order_id, return_ts) AS change_count
FROM return_changes
WHERE commit_version >= 1200 AND order_id IS NOT NULL AND return_ts IS NOT NULL
  AND change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY order_id, return_ts ORDER BY commit_version DESC, change_type = 'delete',
  order_dt DESC, reason DESC, return_id DESC, product_id DESC, refund_amount DESC) = 1
