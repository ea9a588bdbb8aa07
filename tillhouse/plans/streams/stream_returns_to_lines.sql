-- uses: first_lines, cleaned_return_rows
SELECT DISTINCT order_id, item_seq, return_ts, product_id, customer_id, order_ts,
  (return_ts::DATE - order_ts::DATE)::INT AS return_days
FROM first_lines JOIN cleaned_return_rows USING (order_id, product_id)
WHERE return_days BETWEEN 0 AND 15
