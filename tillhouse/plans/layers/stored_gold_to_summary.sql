-- uses: gold_line_versions
-- A group has the totals of the last run that summarised it.
SELECT date_id, unit_price_currency AS currency, sum(quantity)::BIGINT AS total_quantity,
  sum(gross_amount)::DOUBLE AS total_gross_amount, sum(total_discount_amount)::DOUBLE AS total_discount_amount,
  sum(tax_amount)::DOUBLE AS total_tax_amount, sum(net_amount)::DOUBLE AS total_net_amount
FROM (
  FROM (
    FROM gold_line_versions JOIN (SELECT DISTINCT run AS after_run FROM gold_line_versions) ON run <= after_run
    QUALIFY run = max(run) OVER (PARTITION BY after_run, order_id, seq_no))
  QUALIFY after_run = min(after_run) OVER ()
    OR transaction_date >= max(transaction_date) OVER (PARTITION BY after_run) - 30)
GROUP BY date_id, currency, after_run
QUALIFY after_run = max(after_run) OVER (PARTITION BY date_id, currency)
