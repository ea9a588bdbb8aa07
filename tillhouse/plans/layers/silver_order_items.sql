-- uses: cleaned_lines
SELECT order_id, item_seq, dt, order_ts, customer_id, product_id, quantity, unit_price::DOUBLE AS unit_price,
  unit_price_currency, discount_pct::DOUBLE AS discount_pct, tax_amount::DOUBLE AS tax_amount, channel, coupon_code
FROM cleaned_lines
