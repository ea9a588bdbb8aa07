-- uses: cleaned_lines
SELECT * FROM (
  SELECT order_id, item_seq, 'unit_price' AS column_name, price_text AS raw_text,
    unit_price::DOUBLE AS digits_value, signed_price AS decimal_value
  FROM cleaned_lines
  UNION ALL
  SELECT order_id, item_seq, 'discount_pct', discount_text, discount_pct::DOUBLE, signed_discount FROM cleaned_lines)
WHERE digits_value IS DISTINCT FROM decimal_value
