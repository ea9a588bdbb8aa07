-- uses: fact_shipments
SELECT m::DATE AS month_start, count(order_id) AS shipments, count(DISTINCT order_id) AS order_count,
  count(*) FILTER (carrier_group = 'Domestic') AS domestic, count(*) FILTER (is_weekend = 1) AS weekend
FROM generate_series(DATE '2024-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) months(m)
LEFT JOIN fact_shipments ON date_trunc('month', order_dt) = m
GROUP BY m
