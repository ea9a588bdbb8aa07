-- uses: priced_changes
-- The gold row of each order line in every monthly commit that holds it; the history is commit 0.
SELECT greatest(datediff('month', DATE '2025-08-01', commit_timestamp), 0) AS run, order_id, item_seq AS seq_no,
  date_id, dt AS transaction_date, order_ts AS transaction_ts, customer_id, product_id, channel, coupon_code,
  (coupon_code IS NOT NULL)::INT AS coupon_flag, unit_price_currency, quantity, unit_price, gross AS gross_amount,
  discount_pct AS discount_percent, discount AS total_discount_amount, tax_amount, net AS net_amount
FROM priced_changes
WHERE change_type IN ('insert', 'update_postimage')
QUALIFY row_number() OVER (PARTITION BY run, order_id, item_seq ORDER BY commit_timestamp DESC, commit_version DESC,
  dt DESC, order_ts DESC, customer_id DESC, product_id DESC, quantity DESC, unit_price DESC,
  unit_price_currency DESC, discount_pct DESC, tax_amount DESC, channel DESC, coupon_code DESC) = 1
