-- uses: surviving_returns
SELECT order_id, return_ts, order_dt, reason, return_id, product_id, refund_amount FROM surviving_returns
