-- Every order-line change that has a key, priced.
SELECT *, strftime(dt, '%Y%m%d') AS date_id,
  quantity * unit_price::DECIMAL(30, 2) AS gross,
  round(gross * discount_pct * 0.01, 2) AS discount,
  gross - discount + tax_amount AS net
FROM order_item_changes
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
