-- uses: cleaned_lines, silver_shipments, silver_returns, dim_products, dim_brands, dim_categories, dim_customers
WITH children AS (
  SELECT 'fact_order_items' AS child, 'product_id' AS key_column, product_id::VARCHAR AS k FROM cleaned_lines
  UNION ALL SELECT 'fact_order_items', 'customer_id', customer_id FROM cleaned_lines
  UNION ALL SELECT 'fact_shipments', 'order_id', order_id FROM silver_shipments
  UNION ALL SELECT 'fact_returns', 'order_id', order_id FROM silver_returns
  UNION ALL SELECT 'fact_returns', 'product_id', product_id FROM silver_returns
  UNION ALL SELECT 'dim_products', 'category_code', category_code FROM dim_products
  UNION ALL SELECT 'dim_products', 'brand_code', brand_code FROM dim_products
  UNION ALL SELECT 'dim_brands', 'category_code', category_code FROM dim_brands
), parents AS (
  SELECT 'order_id' AS key_column, order_id::VARCHAR AS k FROM cleaned_lines
  UNION SELECT 'product_id', product_id FROM dim_products UNION SELECT 'customer_id', customer_id FROM dim_customers
  UNION SELECT 'category_code', category_code FROM dim_categories UNION SELECT 'brand_code', brand_code FROM dim_brands
)
SELECT f.child, f.key_column, count(c.child) AS child_rows, count(c.child) - count(c.k) AS null_rows,
  count(c.k) FILTER (p.k IS NULL) AS orphan_rows, count(DISTINCT c.k) FILTER (p.k IS NULL) AS orphan_keys
FROM (VALUES ('fact_order_items', 'product_id'), ('fact_order_items', 'customer_id'), ('fact_shipments', 'order_id'),
  ('fact_returns', 'order_id'), ('fact_returns', 'product_id'), ('dim_products', 'category_code'),
  ('dim_products', 'brand_code'), ('dim_brands', 'category_code')) f(child, key_column)
LEFT JOIN children c ON c.child = f.child AND c.key_column = f.key_column
LEFT JOIN parents p ON p.key_column = c.key_column AND p.k = c.k
GROUP BY ALL
