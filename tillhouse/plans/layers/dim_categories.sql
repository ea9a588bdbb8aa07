SELECT code AS category_code, nullif(trim(category_name, ' '), '') AS category_name
FROM (SELECT *, upper(trim(category_code, ' ')) AS code FROM raw_categories)
WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ingested_at DESC, record_id DESC) = 1
