-- uses: gold_order_items
SELECT transaction_id, seq_no, date_id, unit_price_currency, net_amount, deleted_version
FROM gold_order_items
JOIN (
  SELECT order_id AS transaction_id, item_seq AS seq_no,
    max(commit_version) FILTER (change_type = 'delete') AS deleted_version
  FROM order_item_changes GROUP BY ALL
  HAVING deleted_version > max(commit_version) FILTER (change_type IN ('insert', 'update_postimage'))
) USING (transaction_id, seq_no)
