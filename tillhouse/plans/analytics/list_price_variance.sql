-- uses: lines
SELECT product_id, count(*) AS line_count, count(*) - count(list_price) AS unlisted_lines,
  count(*) FILTER (unit_price < list_price) AS below_list, count(*) FILTER (unit_price > list_price) AS above_list,
  sum(quantity * (unit_price::DECIMAL(30, 2) - list_price))::DOUBLE AS variance_amount
FROM (
  SELECT *, (
    SELECT first(price ORDER BY p.ingested_at DESC, p.record_id DESC) FROM raw_products p
    WHERE p.product_id = l.product_id AND p.ingested_at <= l.order_ts) AS list_price
  FROM lines l
  WHERE currency = 'INR' AND product_id IS NOT NULL AND order_ts IS NOT NULL AND gross IS NOT NULL)
GROUP BY ALL
