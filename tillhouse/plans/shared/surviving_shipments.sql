-- uses: cleaned_shipment_rows
SELECT * FROM cleaned_shipment_rows
WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id ORDER BY ingested_at DESC, record_id DESC) = 1
