-- uses: cleaned_lines, silver_returns
SELECT date_trunc('month', ordered)::DATE AS month_start, count(*) AS order_count, count(returned) AS returned_orders,
  count(returned) / count(*) AS return_rate, count(*) FILTER (returned - ordered <= 7) AS within_7_days,
  count(*) FILTER (returned - ordered <= 15) AS within_15_days,
    count(*) FILTER (returned - ordered <= 30) AS within_30_days
FROM (SELECT order_id, min(dt) AS ordered FROM cleaned_lines GROUP BY ALL)
LEFT JOIN (SELECT order_id, min(return_ts)::DATE AS returned FROM silver_returns GROUP BY ALL) USING (order_id)
GROUP BY ALL
