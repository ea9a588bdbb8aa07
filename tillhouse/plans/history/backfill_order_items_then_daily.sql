SELECT *, rows_read - rejected - inserted AS duplicates, (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM (
  SELECT if(ingested_at < TIMESTAMP '2025-09-01', DATE '2025-08-31', ingested_at::DATE) AS load_date,
    if(ingested_at < TIMESTAMP '2025-09-01', 'backfill', 'daily') AS phase,
    count(*) AS rows_read, count(*) FILTER (NOT has_key) AS rejected, count(*) FILTER (has_key AND n = 1) AS inserted
  FROM (
    SELECT ingested_at, order_id IS NOT NULL AND item_seq IS NOT NULL AS has_key,
      row_number() OVER (PARTITION BY order_id, item_seq ORDER BY ingested_at) AS n
    FROM raw_order_items)
  GROUP BY ALL)
