-- uses: cleaned_return_rows, silver_returns
SELECT r.return_id, order_id, return_ts, r.product_id, r.refund_amount, s.return_id AS kept_return_id
FROM cleaned_return_rows r JOIN silver_returns s USING (order_id, return_ts)
WHERE r.return_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_returns k WHERE k.return_id = r.return_id)
QUALIFY row_number() OVER (PARTITION BY r.return_id ORDER BY ingested_at DESC, record_id DESC) = 1
