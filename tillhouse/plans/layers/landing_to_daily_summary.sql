-- uses: landed_records
SELECT date_id, currency, sum(quantity)::BIGINT AS total_quantity, sum(gross)::DOUBLE AS total_gross_amount,
  sum(discount)::DOUBLE AS total_discount_amount, sum(tax)::DOUBLE AS total_tax_amount,
  sum(gross - discount + tax)::DOUBLE AS total_net_amount
FROM (
  SELECT replace(v['dt'], '-', '') AS date_id, v['unit_price_currency'] AS currency,
    CASE WHEN lower(v['quantity']) = 'two' THEN 2
         WHEN regexp_full_match(trim(v['quantity'], ' '), '[+-]?[0-9]{1,9}(\.[0-9]+)?')
         THEN split_part(trim(v['quantity'], ' '), '.', 1)::INT END AS quantity,
    regexp_replace(v['unit_price'], '[^0-9]', '', 'g') AS price_digits,
    regexp_replace(v['discount_pct'], '[^0-9]', '', 'g') AS discount_digits,
    CASE WHEN length(price_digits) BETWEEN 1 AND 9 THEN quantity * price_digits::DECIMAL(30, 2) END AS gross,
    CASE WHEN length(discount_digits) BETWEEN 1 AND 9 THEN gross * discount_digits::INT * 0.01 END AS discount,
    v['tax_amount']::DECIMAL(18, 2) AS tax
  FROM landed_records
  WHERE feed = 'order_items' AND v['order_id'] IS NOT NULL AND v['item_seq'] IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY v['order_id']::BIGINT, v['item_seq']::INT ORDER BY modified_at, file_path, line_no) = 1)
GROUP BY ALL
