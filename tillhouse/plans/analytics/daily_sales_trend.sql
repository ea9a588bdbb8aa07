-- uses: lines
WITH daily AS (
  SELECT g.currency, sales_date, count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0) AS net
  FROM (
    SELECT currency, unnest(generate_series(min(min(dt)) OVER (), max(max(dt)) OVER (),
      INTERVAL 1 DAY))::DATE AS sales_date
    FROM lines WHERE dt IS NOT NULL GROUP BY currency) g
  LEFT JOIN lines l ON l.currency IS NOT DISTINCT FROM g.currency AND l.dt = g.sales_date
  GROUP BY ALL
)
SELECT currency, sales_date, order_count, net::DOUBLE AS net_amount,
  (sum(net) OVER (PARTITION BY currency ORDER BY sales_date RANGE INTERVAL 6 DAY PRECEDING))::DOUBLE AS net_7_days,
  (sum(net) OVER (PARTITION BY currency ORDER BY sales_date RANGE INTERVAL 29 DAY PRECEDING))::DOUBLE AS net_30_days,
  if(count(*) OVER weeks = 7, median(order_count) OVER weeks, NULL)::BIGINT AS usual_orders,
  CASE WHEN coalesce(usual_orders, 0) = 0 THEN NULL WHEN order_count > 2 * usual_orders THEN 'high'
       WHEN order_count < usual_orders / 2 THEN 'low' ELSE 'normal' END AS flag
FROM daily
WINDOW weeks AS (PARTITION BY currency, isodow(sales_date) ORDER BY sales_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
