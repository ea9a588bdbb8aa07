SELECT order_id, shipment_id, order_dt, carrier,
  if(carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART'), 'Domestic', 'International') AS carrier_group,
  if(isodow(order_dt) >= 6, 1, 0) AS is_weekend
FROM shipment_changes
WHERE change_type IN ('insert', 'update_postimage') AND order_id IS NOT NULL AND shipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id
  ORDER BY commit_timestamp DESC, commit_version DESC, order_dt DESC, carrier DESC) = 1
