-- uses: fact_shipments, silver_returns
WITH carried AS (
  SELECT DISTINCT carrier, carrier_group, order_id, count(*) OVER (PARTITION BY order_id) > 1 AS is_split,
    order_id IN (SELECT order_id FROM silver_returns) AS is_returned
  FROM fact_shipments
)
SELECT carrier, carrier_group, count(*) AS order_count, count(*) FILTER (is_split) AS split_orders,
  count(*) FILTER (is_returned) AS returned_orders, avg(is_returned::INT) AS return_rate, (
    SELECT reason FROM carried o JOIN silver_returns USING (order_id)
    WHERE o.carrier IS NOT DISTINCT FROM c.carrier AND reason IS NOT NULL
    GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1) AS top_reason
FROM carried c GROUP BY carrier, carrier_group
