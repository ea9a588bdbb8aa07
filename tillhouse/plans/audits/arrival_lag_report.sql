-- uses: cleaned_shipment_rows, cleaned_return_rows
SELECT feed, month_start, len(lags) AS records, lags[(len(lags) * 50 + 99) // 100] AS p50_days,
  lags[(len(lags) * 95 + 99) // 100] AS p95_days, lags[(len(lags) * 99 + 99) // 100] AS p99_days,
  lags[-1] AS max_days, len([d FOR d IN lags IF d > 30]) AS over_30_days
FROM (
  SELECT feed, date_trunc('month', ingested_at)::DATE AS month_start,
    list_sort(list((ingested_at::DATE - dt)::INT)) AS lags
  FROM (
    SELECT 'order_items' AS feed, record_id, dt, ingested_at FROM raw_order_items
    UNION SELECT 'order_shipments', record_id, order_dt, ingested_at FROM cleaned_shipment_rows
    UNION SELECT 'order_returns', record_id, return_ts::DATE, ingested_at FROM cleaned_return_rows)
  WHERE dt IS NOT NULL GROUP BY ALL)
