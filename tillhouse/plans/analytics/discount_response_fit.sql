-- uses: cleaned_lines, dim_products
SELECT category_code, count(*) AS line_count,
  if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
  if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
  if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1, corr(quantity, discount_pct) ^ 2,
    NULL) AS r_squared
FROM cleaned_lines LEFT JOIN dim_products USING (product_id)
WHERE quantity >= 1 AND discount_pct BETWEEN 0 AND 100
GROUP BY ALL
