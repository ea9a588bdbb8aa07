-- uses: lines
SELECT currency, product_id, net::DOUBLE AS net_amount, sales_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
  CASE WHEN so_far - net < total * 0.80 THEN 'A' WHEN so_far - net < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT *, row_number() OVER w AS sales_rank, sum(net) OVER w AS so_far, sum(net) OVER (PARTITION BY currency) AS total
  FROM (SELECT currency, product_id, sum(net) AS net FROM lines WHERE product_id IS NOT NULL GROUP BY ALL)
  WHERE net > 0
  WINDOW w AS (PARTITION BY currency ORDER BY net DESC, product_id))
