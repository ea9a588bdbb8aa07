-- uses: landed_records
SELECT file_path, v['order_id']::BIGINT AS order_id, v['shipment_id']::BIGINT AS shipment_id,
  v['order_dt'] AS order_dt, v['carrier'] AS carrier, rescued_count, rescued_data
FROM landed_records WHERE feed = 'order_shipments'
