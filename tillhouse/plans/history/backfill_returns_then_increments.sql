-- uses: fact_returns, return_versions
SELECT date_trunc('month', f.return_ts)::DATE AS month_start, count(b.record_id) AS baseline_returns,
  count(*) AS final_returns, count(*) FILTER (b.record_id IS NULL) AS added,
  count(b.record_id) FILTER ((b.order_dt, b.reason, b.return_id, b.product_id, b.refund_amount)
    IS DISTINCT FROM (f.order_dt, f.reason, f.return_id, f.product_id, f.refund_amount)) AS restated,
  sum(is_late_return)::BIGINT AS final_late
FROM fact_returns f
LEFT JOIN (
  SELECT * FROM return_versions WHERE ingested_at < TIMESTAMP '2025-09-01'
  QUALIFY row_number() OVER (PARTITION BY order_id, return_ts ORDER BY ingested_at DESC, record_id DESC) = 1
) b USING (order_id, return_ts)
GROUP BY ALL
