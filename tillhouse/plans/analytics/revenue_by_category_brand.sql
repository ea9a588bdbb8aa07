-- uses: lines, dim_products, dim_brands, dim_categories
SELECT grain, currency, t.category_code, t.brand_code, category_name, brand_name, order_count, units, net_amount
FROM (
  SELECT CASE grouping(category_code, brand_code) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
    currency, category_code, brand_code, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(net)::DOUBLE AS net_amount
  FROM lines LEFT JOIN dim_products USING (product_id)
  GROUP BY currency, ROLLUP (category_code, brand_code)) t
LEFT JOIN dim_categories c ON c.category_code = t.category_code
LEFT JOIN dim_brands b ON b.brand_code = t.brand_code
