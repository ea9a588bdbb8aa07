-- uses: first_lines
SELECT order_id, item_seq, coalesce(own, recovered) AS dt,
  CASE WHEN own IS NOT NULL THEN 'column' WHEN recovered IS NOT NULL THEN 'rescued' ELSE 'none' END AS dt_source,
  json_extract_string(rescued, '$.warehouse') AS warehouse
FROM (
  SELECT order_id, item_seq, dt AS own, if(json_valid(rescued_data), rescued_data, NULL) AS rescued,
    json_extract_string(rescued, '$.dt') AS text,
    if(regexp_full_match(text, '\d\d-\d\d-\d{4}'), try_strptime(text, '%d-%m-%Y')::DATE, NULL) AS recovered
  FROM first_lines)
