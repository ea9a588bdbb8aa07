-- uses: gold_line_versions
-- Every version of a row is published by its own commit, and as a pre-image by the next one that holds its key.
WITH versions AS (
  SELECT 'order_items' AS feed, * FROM gold_line_versions
  UNION ALL BY NAME
  SELECT 'order_shipments' AS feed, greatest(datediff('month', DATE '2025-08-01', commit_timestamp), 0) AS run,
    order_id, shipment_id, order_dt, carrier, if(isodow(order_dt) >= 6, 1, 0) AS is_weekend,
    if(carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART'), 'Domestic', 'International') AS carrier_group
  FROM shipment_changes
  WHERE change_type IN ('insert', 'update_postimage') AND order_id IS NOT NULL AND shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, order_id, shipment_id
    ORDER BY commit_timestamp DESC, commit_version DESC, order_dt DESC, carrier DESC) = 1
  UNION ALL BY NAME
  SELECT 'order_returns' AS feed, greatest(datediff('month', DATE '2025-08-01', commit_timestamp), 0) AS run,
    order_id, return_ts, order_dt, reason, return_id, product_id, refund_amount,
    strftime(order_dt, '%Y%m%d') AS date_id, (return_ts::DATE - order_dt)::INT AS return_days,
    if(return_days <= 15, 1, 0) AS is_within_policy, if(return_days > 15, 1, 0) AS is_late_return
  FROM return_changes
  WHERE change_type IN ('insert', 'update_postimage') AND order_id IS NOT NULL AND return_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, order_id, return_ts ORDER BY commit_timestamp DESC, commit_version DESC,
    order_dt DESC, reason DESC, return_id DESC, product_id DESC, refund_amount DESC) = 1),
images AS (
  SELECT *, unnest([run, next_run]) AS commit_version,
    unnest([if(last_run IS NULL, 'insert', 'update_postimage'), 'update_preimage']) AS change_type
  FROM (
    SELECT *, lag(run) OVER of_key AS last_run, lead(run) OVER of_key AS next_run
    FROM versions
    WINDOW of_key AS (PARTITION BY feed, order_id, seq_no, shipment_id, return_ts ORDER BY run)))
SELECT feed, commit_version, change_type, order_id, seq_no, shipment_id, return_ts, date_id, transaction_date,
  transaction_ts, customer_id, product_id, channel, coupon_code, coupon_flag, unit_price_currency, quantity,
  unit_price::DOUBLE AS unit_price, gross_amount::DOUBLE AS gross_amount, discount_percent::DOUBLE AS discount_percent,
  total_discount_amount::DOUBLE AS total_discount_amount, tax_amount::DOUBLE AS tax_amount,
  net_amount::DOUBLE AS net_amount, order_dt, carrier, carrier_group, is_weekend, reason, return_id, refund_amount,
  return_days, is_within_policy, is_late_return
FROM images
WHERE commit_version IS NOT NULL
