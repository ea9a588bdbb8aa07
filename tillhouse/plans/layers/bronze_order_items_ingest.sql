-- uses: landed_records
SELECT file_path, v['order_id']::BIGINT AS order_id, v['item_seq']::INT AS item_seq, v['dt']::DATE AS dt,
  v['order_ts']::TIMESTAMP AS order_ts, v['customer_id']::BIGINT AS customer_id, v['product_id']::BIGINT AS product_id,
  v['quantity'] AS quantity, v['unit_price'] AS unit_price, v['unit_price_currency'] AS unit_price_currency,
  v['discount_pct'] AS discount_pct, v['tax_amount']::DECIMAL(18, 2) AS tax_amount, v['channel'] AS channel,
  v['coupon_code'] AS coupon_code, rescued_count, rescued_data
FROM landed_records WHERE feed = 'order_items'
