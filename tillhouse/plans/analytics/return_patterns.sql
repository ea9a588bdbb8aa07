-- uses: fact_returns
SELECT date_trunc('month', return_ts)::DATE AS month_start, reason, count(*) AS return_count,
  sum(is_within_policy)::BIGINT AS within_policy, sum(is_late_return)::BIGINT AS late_returns,
  avg(is_late_return) AS late_share, avg(return_days) AS mean_days, median(return_days) AS median_days
FROM fact_returns GROUP BY ALL
