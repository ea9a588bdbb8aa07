-- uses: landed_lines
SELECT feed, array_to_string(names, ',') AS header, file_count, first_seen, last_seen,
  list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])) AS added_columns,
  list_sort([n FOR n IN expected IF NOT list_contains(names, n)]) AS missing_columns,
  places <> list_sort(places) AS reordered
FROM (
  SELECT *, [list_position(names, n) FOR n IN expected IF list_contains(names, n)] AS places
  FROM (
    SELECT feed, header AS names, count(*) AS file_count, min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM landed_lines WHERE line_no = 1 GROUP BY ALL)
  JOIN (VALUES
    ('order_items', ['order_id', 'item_seq', 'dt', 'order_ts', 'customer_id', 'product_id', 'quantity',
      'unit_price', 'unit_price_currency', 'discount_pct', 'tax_amount', 'channel', 'coupon_code']),
    ('order_shipments', ['order_id', 'shipment_id', 'order_dt', 'carrier']),
    ('order_returns', ['order_id', 'return_ts', 'order_dt', 'reason', 'return_id', 'product_id', 'refund_amount'])
  ) layouts(feed, expected) USING (feed))
