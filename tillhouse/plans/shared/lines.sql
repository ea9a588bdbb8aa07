-- uses: cleaned_lines
-- Priced order lines, with amounts still in decimals.
SELECT *, unit_price_currency AS currency, strftime(dt, '%Y%m%d') AS date_id,
  date_trunc('month', dt)::DATE AS month_start,
  quantity * unit_price::DECIMAL(30, 2) AS gross,
  round(gross * discount_pct * 0.01, 2) AS discount,
  gross - discount + tax_amount AS net
FROM cleaned_lines
