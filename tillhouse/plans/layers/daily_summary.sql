-- uses: lines
SELECT date_id, currency, sum(quantity)::BIGINT AS total_quantity, sum(gross)::DOUBLE AS total_gross_amount,
  sum(discount)::DOUBLE AS total_discount_amount, sum(tax_amount)::DOUBLE AS total_tax_amount,
  sum(net)::DOUBLE AS total_net_amount
FROM lines GROUP BY ALL
