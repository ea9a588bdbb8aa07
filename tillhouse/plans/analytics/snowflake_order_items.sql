-- uses: lines, dim_products, dim_brands, dim_categories, dim_customers
SELECT order_id AS transaction_id, item_seq AS seq_no, date_id, customer_id, product_id, quantity, unit_price_currency,
  net::DOUBLE AS net_amount, sku, brand_name, category_name, country,
  year(dt)::INT AS year, quarter(dt)::INT AS quarter, (isodow(dt) >= 6)::INT AS is_weekend
FROM lines
LEFT JOIN dim_products p USING (product_id)
LEFT JOIN dim_brands b ON b.brand_code = p.brand_code
LEFT JOIN dim_categories c ON c.category_code = p.category_code
LEFT JOIN dim_customers USING (customer_id)
