-- uses: cleaned_lines, dim_products
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, category_code, count(*) AS line_count,
  sum(quantity)::BIGINT AS units
FROM (
  SELECT *, (order_ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
  FROM cleaned_lines WHERE order_ts IS NOT NULL)
LEFT JOIN dim_products USING (product_id)
GROUP BY ALL
