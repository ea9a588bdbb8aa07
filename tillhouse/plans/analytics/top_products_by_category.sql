-- uses: lines, dim_products
SELECT quarter_start, category_code,
  (row_number() OVER (PARTITION BY quarter_start, category_code ORDER BY units DESC, product_id))::INT AS sales_rank,
  product_id, sku, units, order_count
FROM (
  SELECT date_trunc('quarter', dt)::DATE AS quarter_start, product_id, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count
  FROM lines WHERE dt IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
LEFT JOIN dim_products USING (product_id)
QUALIFY sales_rank <= 10
