-- uses: cleaned_shipment_rows
WITH commits AS (
  SELECT *, greatest(date_diff('month', DATE '2025-08-01', ingested_at::DATE), 0) AS version
  FROM cleaned_shipment_rows WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id, version ORDER BY ingested_at DESC, record_id DESC) = 1
), linked AS (
  SELECT *, lag(version) OVER w AS earlier, lead(version) OVER w AS later
  FROM commits WINDOW w AS (PARTITION BY order_id, shipment_id ORDER BY version)
)
SELECT order_id, shipment_id, order_dt, carrier, if(earlier IS NULL, 'insert', 'update_postimage') AS change_type,
  version AS commit_version
FROM linked
UNION ALL
SELECT order_id, shipment_id, order_dt, carrier, 'update_preimage', later FROM linked WHERE later IS NOT NULL
