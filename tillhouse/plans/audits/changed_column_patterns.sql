WITH images AS (
  SELECT * FROM order_item_changes
  QUALIFY count(*) OVER (PARTITION BY order_id, item_seq, commit_version, change_type) = 1
)
SELECT concat_ws(',',
    if(a.dt IS DISTINCT FROM b.dt, 'dt', NULL),
    if(a.order_ts IS DISTINCT FROM b.order_ts, 'order_ts', NULL),
    if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
    if(a.product_id IS DISTINCT FROM b.product_id, 'product_id', NULL),
    if(a.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
    if(a.unit_price IS DISTINCT FROM b.unit_price, 'unit_price', NULL),
    if(a.unit_price_currency IS DISTINCT FROM b.unit_price_currency, 'unit_price_currency', NULL),
    if(a.discount_pct IS DISTINCT FROM b.discount_pct, 'discount_pct', NULL),
    if(a.tax_amount IS DISTINCT FROM b.tax_amount, 'tax_amount', NULL),
    if(a.channel IS DISTINCT FROM b.channel, 'channel', NULL),
    if(a.coupon_code IS DISTINCT FROM b.coupon_code, 'coupon_code', NULL)) AS changed_columns,
  count(*) AS update_count, count(DISTINCT order_id) AS order_count, count(*) / sum(count(*)) OVER () AS update_share
FROM images a JOIN images b USING (order_id, item_seq, commit_version)
WHERE a.change_type = 'update_preimage' AND b.change_type = 'update_postimage'
GROUP BY 1
