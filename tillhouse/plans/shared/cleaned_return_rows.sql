-- Every raw return under the cleaning rules.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(
           trim(return_ts, ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
         THEN try_cast(trim(return_ts, ' Z') AS TIMESTAMP) END AS return_ts,
    CASE WHEN regexp_full_match(trim(order_dt, ' '), '\d{4}-\d\d-\d\d') THEN try_cast(order_dt AS DATE) END AS order_dt,
    upper(trim(reason, ' ')) AS reason),
  raw_returns.return_ts AS return_ts_text, raw_returns.order_dt AS order_dt_text
FROM raw_returns
