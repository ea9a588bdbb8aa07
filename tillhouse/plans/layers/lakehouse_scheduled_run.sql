-- uses: landed_records
SELECT feed,
  (SELECT count(*) FROM landing_files f WHERE f.feed = feeds.feed AND f.file_path LIKE '%.csv') AS file_count,
  count(line_no) AS bronze_rows, count(*) FILTER (rescued_count > 0) AS rescued_rows,
  count(*) FILTER (NOT has_key) AS rejected_rows,
  count(DISTINCT (order_id, second_key)) FILTER (has_key) AS silver_rows, silver_rows AS gold_rows,
  count(DISTINCT order_id) FILTER (has_key) AS gold_orders
FROM (VALUES ('order_items'), ('order_shipments'), ('order_returns')) feeds(feed)
LEFT JOIN (
  SELECT feed, line_no, rescued_count, v['order_id']::BIGINT AS order_id,
    CASE WHEN feed <> 'order_returns' THEN coalesce(v['item_seq'], v['shipment_id'])::BIGINT
         WHEN regexp_full_match(
           trim(v['return_ts'], ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
         THEN epoch_us(try_cast(trim(v['return_ts'], ' Z') AS TIMESTAMP)) END AS second_key,
    order_id IS NOT NULL AND second_key IS NOT NULL AS has_key
  FROM landed_records) USING (feed)
GROUP BY feed
