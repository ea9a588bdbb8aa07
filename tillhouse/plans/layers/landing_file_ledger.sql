-- uses: landed_lines
SELECT file_path, feed, modified_at, strlen(file_text) AS size_bytes,
  CASE WHEN file_path NOT LIKE '%.csv' THEN 'skipped' WHEN n IS NULL THEN 'empty'
       WHEN n = 1 THEN 'header_only' ELSE 'loaded' END AS status,
  coalesce(n - 1, 0) AS data_rows
FROM landing_files LEFT JOIN (SELECT file_path, count(*) AS n FROM landed_lines GROUP BY ALL) USING (file_path)
