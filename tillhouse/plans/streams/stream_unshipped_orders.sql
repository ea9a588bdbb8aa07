-- uses: first_lines
SELECT * FROM (
  SELECT order_id, min(ingested_at) AS first_seen_at, first_seen_at + INTERVAL 168 HOUR AS deadline
  FROM first_lines GROUP BY order_id) o
WHERE deadline < greatest((SELECT max(ingested_at) FROM raw_order_items), (SELECT max(ingested_at) FROM raw_shipments))
  AND NOT EXISTS (
    SELECT 1 FROM raw_shipments s
    WHERE s.order_id = o.order_id AND s.shipment_id IS NOT NULL AND s.ingested_at <= o.deadline)
