WITH states AS (
  SELECT order_id, shipment_id, commit_version, carrier,
    if(change_type = 'delete', 'deleted', coalesce('=' || carrier, 'none')) AS state
  FROM shipment_changes
  WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY order_id, shipment_id, commit_version ORDER BY change_type = 'delete', carrier DESC) = 1
)
SELECT order_id, shipment_id, min(commit_version) AS from_version, to_version, carrier, to_version IS NULL AS is_current
FROM (
  SELECT *, (
    SELECT min(commit_version) FROM states n
    WHERE n.order_id = s.order_id AND n.shipment_id = s.shipment_id
      AND n.commit_version > s.commit_version AND n.state <> s.state) AS to_version
  FROM states s WHERE state <> 'deleted')
GROUP BY order_id, shipment_id, to_version, carrier
