WITH loads AS (
  SELECT feed, ingested_at::DATE AS load_date, count(*) AS n, count(DISTINCT file_path) AS files
  FROM (
    SELECT 'order_items' AS feed, ingested_at, file_path FROM raw_order_items
    UNION ALL SELECT 'order_shipments', ingested_at, file_path FROM raw_shipments
    UNION ALL SELECT 'order_returns', ingested_at, file_path FROM raw_returns)
  GROUP BY ALL),
calendar AS (
  SELECT feed, unnest(days)::DATE AS load_date
  FROM (
    SELECT feed, generate_series(min(min(load_date)) OVER (), max(max(load_date)) OVER (), INTERVAL 1 DAY) AS days
    FROM loads GROUP BY feed))
SELECT c.feed, c.load_date,
  if(l.load_date = c.load_date, n, 0) AS row_count, if(l.load_date = c.load_date, files, 0) AS file_count,
  (c.load_date - l.load_date)::INT AS silent_days
FROM calendar c ASOF LEFT JOIN loads l ON c.feed = l.feed AND c.load_date >= l.load_date
