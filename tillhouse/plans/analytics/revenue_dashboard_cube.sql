-- uses: lines, dim_customers
SELECT currency, grouping(country, quarter_start, channel)::INT AS summed_over, country, quarter_start, channel,
  count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(net)::DOUBLE AS net_amount
FROM (SELECT *, date_trunc('quarter', dt)::DATE AS quarter_start FROM lines) LEFT JOIN dim_customers USING (customer_id)
GROUP BY currency, CUBE (country, quarter_start, channel)
