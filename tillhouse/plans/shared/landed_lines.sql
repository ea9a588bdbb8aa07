-- The non-empty lines of the CSV files as lists of unquoted fields. Line 1 is the header.
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header
FROM (
  SELECT feed, file_path, modified_at, line_no,
    [CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
  FROM (
    SELECT feed, file_path, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
      SELECT *, [t FOR t IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''),
        '\r?\n') IF t <> ''] AS texts
      FROM landing_files WHERE file_path LIKE '%.csv')))
