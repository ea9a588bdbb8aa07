SELECT * EXCLUDE (change_type, commit_version, commit_timestamp), commit_version AS last_version
FROM order_item_changes
WHERE commit_version <= 1000 AND order_id IS NOT NULL AND item_seq IS NOT NULL
  AND change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY change_type <> 'delete' AND row_number() OVER (
  PARTITION BY order_id, item_seq ORDER BY commit_version DESC, change_type = 'delete',
  dt DESC, order_ts DESC, customer_id DESC, product_id DESC, quantity DESC, unit_price DESC,
  unit_price_currency DESC, discount_pct DESC, tax_amount DESC, channel DESC, coupon_code DESC) = 1
