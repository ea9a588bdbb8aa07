-- uses: dim_categories
SELECT code AS brand_code, nullif(trim(brand_name, ' '), '') AS brand_name, category AS category_code,
  EXISTS (SELECT 1 FROM dim_categories c WHERE c.category_code = category) AS category_known
FROM (
  SELECT *, upper(trim(brand_code, ' ')) AS code, nullif(upper(trim(category_code, ' ')), '') AS category
  FROM raw_brands)
WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ingested_at DESC, record_id DESC) = 1
