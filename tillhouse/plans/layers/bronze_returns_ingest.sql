-- uses: landed_records
SELECT file_path, v['order_id']::BIGINT AS order_id, v['return_ts'] AS return_ts, v['order_dt'] AS order_dt,
  v['reason'] AS reason, v['return_id']::BIGINT AS return_id, v['product_id']::BIGINT AS product_id,
  v['refund_amount']::DECIMAL(18, 2) AS refund_amount, rescued_count, rescued_data
FROM landed_records WHERE feed = 'order_returns'
