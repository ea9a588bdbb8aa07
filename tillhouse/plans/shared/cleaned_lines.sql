-- uses: cleaned_line_rows
SELECT * FROM cleaned_line_rows
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY ingested_at, record_id) = 1
