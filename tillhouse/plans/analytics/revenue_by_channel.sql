-- uses: lines
SELECT month_start, currency, channel, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  sum(quantity)::BIGINT AS units, sum(gross)::DOUBLE AS gross_amount, sum(discount)::DOUBLE AS discount_amount,
  sum(net)::DOUBLE AS net_amount, net_amount / order_count AS average_order_value
FROM lines GROUP BY month_start, currency, channel
