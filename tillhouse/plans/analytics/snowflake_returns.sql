-- uses: fact_returns, cleaned_lines, dim_products, dim_categories, dim_customers
SELECT order_id, return_ts, product_id, reason, return_days, refund_amount, item_seq AS seq_no, customer_id, channel,
  unit_price_currency, country, sku, category_name
FROM fact_returns
LEFT JOIN cleaned_lines USING (order_id, product_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_categories USING (category_code)
QUALIFY row_number() OVER (PARTITION BY order_id, return_ts ORDER BY item_seq) = 1
