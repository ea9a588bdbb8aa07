-- uses: landed_lines
-- Each data line: the texts that fit their column as a map, and the others as JSON.
SELECT feed, file_path, modified_at, line_no,
  map_from_entries(list((name, text)) FILTER (fits)) AS v,
  count(*) FILTER (text <> '' AND NOT fits)::INT AS rescued_count,
  to_json(map_from_entries(list((name, text) ORDER BY place) FILTER (text <> '' AND NOT fits)))::VARCHAR AS rescued_data
FROM (
  SELECT *, text <> '' AND CASE
      WHEN NOT list_contains(CASE feed
        WHEN 'order_items' THEN ['order_id', 'item_seq', 'dt', 'order_ts', 'customer_id', 'product_id', 'quantity',
          'unit_price', 'unit_price_currency', 'discount_pct', 'tax_amount', 'channel', 'coupon_code']
        WHEN 'order_shipments' THEN ['order_id', 'shipment_id', 'order_dt', 'carrier']
        ELSE ['order_id', 'return_ts', 'order_dt', 'reason', 'return_id', 'product_id', 'refund_amount'] END, name)
        THEN false
      WHEN ends_with(name, '_id') THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
      WHEN name = 'item_seq' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
      WHEN ends_with(name, '_amount')
        THEN regexp_full_match(text, '-?\d+(\.\d\d?)?') AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
      WHEN name = 'dt' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
      WHEN name = 'order_ts' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND try_cast(text AS TIMESTAMP) IS NOT NULL
      ELSE true END AS fits
  FROM (
    SELECT *, coalesce(header[place], '_c' || (place - 1)) AS name
    FROM (SELECT *, unnest(fields) AS text, generate_subscripts(fields, 1) AS place FROM landed_lines
      WHERE line_no > 1)))
GROUP BY ALL
