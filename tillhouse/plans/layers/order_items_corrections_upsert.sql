-- uses: cleaned_line_rows
SELECT order_id, item_seq, dt, order_ts, customer_id, product_id, quantity, signed_price AS unit_price,
  unit_price_currency, signed_discount AS discount_pct, tax_amount::DOUBLE AS tax_amount, channel, coupon_code,
    record_id
FROM cleaned_line_rows
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY record_id DESC) = 1
