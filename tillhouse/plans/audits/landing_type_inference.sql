-- uses: landed_lines
SELECT feed, column_name, value_count,
  coalesce(['int', 'bigint', 'double', 'date', 'timestamp'][choice], 'string') AS inferred_type,
  coalesce(value_count - fitting[choice], 0) AS misfit_count
FROM (
  SELECT *, list_position([value_count > 0 AND n * 100 >= value_count * 95 FOR n IN fitting], true) AS choice
  FROM (
    SELECT feed, column_name, count(text) AS value_count, [
      count(try_cast(text AS INT)) FILTER (regexp_full_match(text, '-?\d+')),
      count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+')),
      count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')),
      count(try_cast(text AS DATE)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d')),
      count(try_cast(text AS TIMESTAMP))
        FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))] AS fitting
    FROM (
      SELECT feed, column_name, if(line_no > 1, nullif(fields[place], ''), NULL) AS text
      FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM landed_lines))
    GROUP BY feed, column_name))
