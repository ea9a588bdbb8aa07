-- uses: lines, silver_returns
SELECT month_start, currency, coalesce(sum(net), 0)::DOUBLE AS sales_amount,
  coalesce(sum(refund), 0)::DOUBLE AS refund_amount,
  (coalesce(sum(net), 0) - coalesce(sum(refund), 0))::DOUBLE AS kept_amount
FROM (
  SELECT month_start, currency, net, NULL AS refund FROM lines
  UNION ALL
  SELECT date_trunc('month', return_ts)::DATE, currency, NULL, refund_amount
  FROM silver_returns
  LEFT JOIN (SELECT order_id, first(currency ORDER BY item_seq) AS currency FROM lines GROUP BY ALL) USING (order_id))
GROUP BY ALL
