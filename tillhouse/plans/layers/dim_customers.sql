SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
  nullif(trim(shipping_address, ' '), '') AS shipping_address, nullif(upper(trim(country, ' ')), '') AS country,
  registered_at
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, record_id DESC) = 1
