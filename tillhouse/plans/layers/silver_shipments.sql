-- uses: surviving_shipments
SELECT order_id, shipment_id, order_dt, carrier FROM surviving_shipments
