-- uses: shipment_tracking
SELECT date_trunc('month', order_dt)::DATE AS month_start, carrier, carrier_group, agreed_days, count(*) AS shipments,
  count(*) FILTER (delivery_days <= agreed_days) AS on_time, count(*) FILTER (delivery_days > agreed_days) AS late,
  count(*) FILTER (waited > agreed_days) AS overdue, count(*) FILTER (waited <= agreed_days) AS pending,
  count(*) FILTER (order_dt IS NULL OR agreed_days IS NULL) AS unrated,
  on_time / nullif(on_time + late + overdue, 0) AS on_time_rate, avg(delivery_days) AS mean_days
FROM (
  SELECT *,
    if(status = 'undelivered', coalesce((SELECT max(ingested_at)::DATE FROM raw_delivery_scans), order_dt) - order_dt,
      NULL) AS waited
  FROM shipment_tracking
  WHERE status != 'unknown_shipment')
LEFT JOIN (
  SELECT nullif(upper(trim(carrier, ' ')), '') AS name, agreed_days
  FROM raw_carrier_terms
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY ingested_at DESC, record_id DESC) = 1) ON name = carrier
GROUP BY month_start, carrier, carrier_group, agreed_days
