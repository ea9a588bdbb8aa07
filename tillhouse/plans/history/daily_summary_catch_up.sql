-- uses: gold_order_items
SELECT date_id, unit_price_currency AS currency, sum(quantity)::BIGINT AS total_quantity,
  sum(gross_amount::DECIMAL(30, 2))::DOUBLE AS total_gross_amount,
  sum(total_discount_amount::DECIMAL(30, 2))::DOUBLE AS total_discount_amount,
  sum(tax_amount::DECIMAL(30, 2))::DOUBLE AS total_tax_amount,
  sum(net_amount::DECIMAL(30, 2))::DOUBLE AS total_net_amount
FROM gold_order_items GROUP BY ALL
