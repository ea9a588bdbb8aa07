-- Every raw order line under the cleaning rules, with both readings of price and discount.
SELECT * REPLACE (
    CASE WHEN lower(quantity) = 'two' THEN 2
         WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]{1,9}(\.[0-9]+)?')
         THEN split_part(trim(quantity, ' '), '.', 1)::INT END AS quantity,
    CASE WHEN length(price_digits) BETWEEN 1 AND 9 THEN price_digits::DECIMAL(18, 2) END AS unit_price,
    CASE WHEN length(discount_digits) BETWEEN 1 AND 9 THEN discount_digits::DECIMAL(18, 2) END AS discount_pct,
    CASE channel WHEN 'web' THEN 'website' WHEN 'app' THEN 'mobile' ELSE lower(channel) END AS channel,
    lower(coupon_code) AS coupon_code),
  quantity AS quantity_text, unit_price AS price_text, discount_pct AS discount_text,
  CASE WHEN regexp_full_match(price_number, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
    THEN price_number::DOUBLE END AS signed_price,
  CASE WHEN regexp_full_match(discount_number, '-?[0-9]{1,9}(\.[0-9]{1,2})?') THEN discount_number::DOUBLE END
    AS signed_discount
FROM (
  SELECT *,
    regexp_replace(unit_price, '[^0-9]', '', 'g') AS price_digits,
    regexp_replace(discount_pct, '[^0-9]', '', 'g') AS discount_digits,
    regexp_replace(unit_price, '[^0-9.-]', '', 'g') AS price_number,
    regexp_replace(discount_pct, '[^0-9.-]', '', 'g') AS discount_number
  FROM raw_order_items)
