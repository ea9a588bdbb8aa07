-- uses: cleaned_shipment_rows
SELECT date_trunc('month', order_dt)::DATE AS month_start, count(*) FILTER (is_old) AS rows_before,
  count(*) FILTER (is_old AND sides = 2) AS rows_removed, count(*) FILTER (NOT is_old) AS rows_written,
  rows_before - rows_removed + rows_written AS rows_after, rows_removed + rows_written > 0 AS touched
FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id, shipment_id) AS sides
  FROM (
    SELECT *, ingested_at < TIMESTAMP '2025-12-01' AS is_old FROM cleaned_shipment_rows
    WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id, is_old ORDER BY ingested_at DESC,
      record_id DESC) = 1))
GROUP BY 1
