SELECT order_id, item_seq, count(*) AS raw_rows, count(DISTINCT record_id) AS records,
  count(DISTINCT (dt, order_ts, customer_id, product_id, quantity, unit_price, unit_price_currency, discount_pct,
    tax_amount, channel, coupon_code)) AS variants,
  CASE WHEN variants > 1 THEN 'conflict' WHEN records > 1 THEN 'resent' ELSE 'replayed' END AS kind,
  first(record_id ORDER BY ingested_at, record_id) AS kept_record_id,
  last(record_id ORDER BY ingested_at, record_id) AS last_record_id,
  (max(ingested_at)::DATE - min(ingested_at)::DATE)::INT AS days_apart
FROM raw_order_items
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
GROUP BY order_id, item_seq HAVING count(*) > 1
