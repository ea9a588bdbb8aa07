-- uses: lines
SELECT date_id, currency, count(*) AS missed_lines, sum(quantity)::BIGINT AS missed_quantity,
  sum(net)::DOUBLE AS missed_net_amount
FROM (
  SELECT * FROM lines
  QUALIFY ingested_at::DATE > min(ingested_at::DATE) OVER ()
    AND (dt IS NULL OR dt < max(dt) OVER (ORDER BY ingested_at::DATE) - 30))
GROUP BY ALL
