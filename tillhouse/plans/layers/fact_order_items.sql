-- uses: lines
SELECT date_id, dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id, customer_id,
  item_seq AS seq_no, product_id, channel, coupon_code, (coupon_code IS NOT NULL)::INT AS coupon_flag,
  unit_price_currency, quantity, unit_price::DOUBLE AS unit_price, gross::DOUBLE AS gross_amount,
  discount_pct::DOUBLE AS discount_percent, discount::DOUBLE AS total_discount_amount,
  tax_amount::DOUBLE AS tax_amount, net::DOUBLE AS net_amount
FROM lines
