SELECT order_id, return_ts, order_dt, reason, return_id, product_id, refund_amount,
  strftime(order_dt, '%Y%m%d') AS date_id, (return_ts::DATE - order_dt)::INT AS return_days,
  if(return_days <= 15, 1, 0) AS is_within_policy, if(return_days > 15, 1, 0) AS is_late_return
FROM return_changes
WHERE change_type IN ('insert', 'update_postimage') AND order_id IS NOT NULL AND return_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, return_ts ORDER BY commit_timestamp DESC, commit_version DESC,
  order_dt DESC, reason DESC, return_id DESC, product_id DESC, refund_amount DESC) = 1
