-- uses: silver_returns
SELECT *, strftime(order_dt, '%Y%m%d') AS date_id, (return_ts::DATE - order_dt)::INT AS return_days,
  if(return_days <= 15, 1, 0) AS is_within_policy, if(return_days > 15, 1, 0) AS is_late_return
FROM silver_returns
