SELECT product_id, nullif(upper(trim(sku, ' ')), '') AS sku, price,
  nullif(upper(trim(category_code, ' ')), '') AS category_code, nullif(upper(trim(brand_code, ' ')), '') AS brand_code
FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC, record_id DESC) = 1
