-- uses: fact_shipments
SELECT order_id, shipment_id, order_dt, carrier, carrier_group, delivered_at,
  (delivered_at::DATE - order_dt)::INT AS delivery_days,
  CASE WHEN carrier_group IS NULL THEN 'unknown_shipment' WHEN delivered_at IS NULL THEN 'undelivered'
    ELSE 'delivered' END AS status
FROM fact_shipments
FULL JOIN (
  SELECT order_id, shipment_id, min(delivered_at) AS delivered_at
  FROM raw_delivery_scans
  WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL AND delivered_at IS NOT NULL
  GROUP BY ALL) USING (order_id, shipment_id)
