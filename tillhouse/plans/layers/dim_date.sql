-- uses: cleaned_lines, silver_shipments, silver_returns
SELECT strftime(d, '%Y%m%d') AS date_key, d::DATE AS calendar_date, year(d)::INT AS year, month(d)::INT AS month,
  quarter(d)::INT AS quarter, isodow(d)::INT AS day_of_week, (isodow(d) >= 6)::INT AS is_weekend
FROM (
  SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS d
  FROM (
    SELECT dt FROM cleaned_lines UNION SELECT order_dt FROM silver_shipments
    UNION SELECT order_dt FROM silver_returns UNION SELECT return_ts::DATE FROM silver_returns))
