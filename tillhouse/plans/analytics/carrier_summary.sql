-- uses: fact_shipments
SELECT *, weekend_shipments / shipments AS weekend_share,
  shipments / sum(shipments) OVER (PARTITION BY month_start) AS month_share
FROM (
  SELECT date_trunc('month', order_dt)::DATE AS month_start, carrier, carrier_group, count(*) AS shipments,
    count(DISTINCT order_id) AS order_count, sum(is_weekend)::BIGINT AS weekend_shipments
  FROM fact_shipments GROUP BY ALL)
