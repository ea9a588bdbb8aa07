-- uses: lines
SELECT window_days, count(*) AS later_lines, count(*) FILTER (dt IS NULL) AS undated_lines,
  count(*) FILTER (dt IS NULL OR dt < newest - window_days) AS missed_lines, missed_lines / later_lines AS missed_share
FROM (
  SELECT dt, newest, unnest([7, 14, 30, 60, 90, 180]) AS window_days
  FROM (
    SELECT dt, max(dt) OVER (ORDER BY ingested_at::DATE) AS newest
    FROM lines
    QUALIFY ingested_at::DATE > min(ingested_at::DATE) OVER ()))
GROUP BY window_days
