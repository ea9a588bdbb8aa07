-- uses: cleaned_lines, silver_returns, dim_products
SELECT *, returned / purchases AS return_rate, sum(returned) OVER w / sum(purchases) OVER w AS category_rate
FROM (
  SELECT l.product_id, category_code, count(DISTINCT l.order_id) AS purchases, count(DISTINCT r.order_id) AS returned
  FROM cleaned_lines l
  LEFT JOIN silver_returns r ON r.order_id = l.order_id AND r.product_id = l.product_id
  LEFT JOIN dim_products p ON p.product_id = l.product_id
  WHERE l.product_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY category_code)
