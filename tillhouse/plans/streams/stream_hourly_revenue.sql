-- uses: lines
SELECT date_trunc('hour', order_ts) AS hour_start, currency, count(*) AS line_count, count(coupon_code) AS coupon_lines,
  sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net_amount
FROM lines WHERE order_ts IS NOT NULL GROUP BY ALL
