-- uses: cleaned_return_rows
-- The returns that have a key and are not mere repeats.
SELECT * FROM cleaned_return_rows
WHERE order_id IS NOT NULL AND return_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, return_ts_text, order_dt_text ORDER BY ingested_at, record_id) = 1
