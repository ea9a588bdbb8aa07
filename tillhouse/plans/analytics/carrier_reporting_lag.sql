-- uses: fact_shipments
SELECT date_trunc('month', order_dt)::DATE AS month_start, carrier, carrier_group,
  count(*) AS shipments, count(took) AS measured,
  list_sort(list(took))[(count(took) * 50 + 99) // 100] AS p50_days,
  list_sort(list(took))[(count(took) * 95 + 99) // 100] AS p95_days
FROM (
  SELECT *, if(reported >= order_dt, reported - order_dt, NULL)::INT AS took
  FROM fact_shipments
  JOIN (SELECT order_id, shipment_id, min(ingested_at)::DATE AS reported FROM raw_shipments GROUP BY ALL)
    USING (order_id, shipment_id))
GROUP BY ALL
