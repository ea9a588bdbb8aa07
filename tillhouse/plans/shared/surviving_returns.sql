-- uses: return_versions
SELECT * FROM return_versions
QUALIFY row_number() OVER (PARTITION BY order_id, return_ts ORDER BY ingested_at DESC, record_id DESC) = 1
