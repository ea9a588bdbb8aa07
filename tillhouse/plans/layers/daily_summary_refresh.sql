-- uses: lines
-- A line is in the summary if the first run saw it or the second run recomputed its day.
SELECT date_id, currency, sum(quantity)::BIGINT AS total_quantity, sum(gross)::DOUBLE AS total_gross_amount,
  sum(discount)::DOUBLE AS total_discount_amount, sum(tax_amount)::DOUBLE AS total_tax_amount,
  sum(net)::DOUBLE AS total_net_amount
FROM lines
WHERE ingested_at < TIMESTAMP '2025-12-15' OR dt >= (SELECT max(dt) - 30 FROM lines)
GROUP BY ALL
