-- uses: lines
SELECT coupon_code, currency, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
  count(DISTINCT customer_id) FILTER (orders > 1) AS repeat_customers, sum(gross)::DOUBLE AS gross_amount,
  sum(discount)::DOUBLE AS discount_amount, sum(net)::DOUBLE AS net_amount,
  discount_amount / nullif(gross_amount, 0) AS discount_share
FROM (SELECT *, count(DISTINCT order_id) OVER (PARTITION BY coupon_code, currency, customer_id) AS orders FROM lines)
GROUP BY coupon_code, currency
