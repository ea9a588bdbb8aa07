-- uses: cleaned_lines
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
  FROM (SELECT DISTINCT order_id, product_id FROM cleaned_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id,
  (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS companion_rank,
  b.product_id AS companion_id, count(*) AS pair_count, count(*) / a.baskets AS confidence,
  confidence * (SELECT count(DISTINCT order_id) FROM members) / b.baskets AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
QUALIFY companion_rank <= 5
