-- uses: lines
WITH monthly AS (
  SELECT g.currency, g.month_start, coalesce(sum(net), 0) AS net
  FROM (
    SELECT DISTINCT currency,
      unnest(generate_series(min(min(month_start)) OVER (), max(max(month_start)) OVER (), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM lines WHERE dt IS NOT NULL GROUP BY currency) g
  LEFT JOIN lines l ON l.currency IS NOT DISTINCT FROM g.currency AND l.month_start = g.month_start
  GROUP BY ALL
)
SELECT currency, month_start, net::DOUBLE AS net_amount,
  net::DOUBLE / nullif(lag(net) OVER w, 0) AS month_ratio, net::DOUBLE / nullif(lag(net, 12) OVER w, 0) AS year_ratio,
  (sum(net) OVER (PARTITION BY currency, year(month_start) ORDER BY month_start))::DOUBLE AS year_to_date
FROM monthly WINDOW w AS (PARTITION BY currency ORDER BY month_start)
