-- uses: silver_shipments
SELECT *,
  if(carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART'), 'Domestic', 'International') AS carrier_group,
  if(isodow(order_dt) >= 6, 1, 0) AS is_weekend
FROM silver_shipments
