-- uses: priced_changes
SELECT date_id, unit_price_currency AS currency, sum(s)::BIGINT AS line_count,
  sum(s * coalesce(quantity, 0))::BIGINT AS total_quantity, sum(s * coalesce(gross, 0))::DOUBLE AS total_gross_amount,
  sum(s * coalesce(discount, 0))::DOUBLE AS total_discount_amount,
  sum(s * coalesce(tax_amount, 0))::DOUBLE AS total_tax_amount, sum(s * coalesce(net, 0))::DOUBLE AS total_net_amount
FROM priced_changes
JOIN (VALUES ('insert', 1), ('update_postimage', 1), ('update_preimage', -1), ('delete', -1)) signs(change_type, s)
  USING (change_type)
GROUP BY ALL HAVING sum(s) <> 0
