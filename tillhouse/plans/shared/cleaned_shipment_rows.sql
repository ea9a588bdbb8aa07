-- Every raw shipment under the cleaning rules.
SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(order_dt, ' '), '\d{4}-\d\d-\d\d') THEN try_cast(order_dt AS DATE) END AS order_dt,
  upper(trim(carrier, ' ')) AS carrier)
FROM raw_shipments
