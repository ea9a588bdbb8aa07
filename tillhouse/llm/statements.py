"""Independent DuckDB SQL reference implementations of the ``jaccard_join`` and ``embedding_dedup`` queries."""

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle
  FROM worded),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
  SELECT a.doc_id AS a, b.doc_id AS b
  FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

COSINE_GROUPS_SQL = """
WITH RECURSIVE
usable AS (
  SELECT vec_id, embedding::DOUBLE[] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
  SELECT a.vec_id AS a, b.vec_id AS b
  FROM usable a JOIN usable b ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
reach(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT vec_id, b FROM reach JOIN links ON other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
  vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""
