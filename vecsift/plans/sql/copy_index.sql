-- The replica after an append-mode copy of the valid stories rows into it.
WITH src AS (
  SELECT *, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss FROM vector_index
), copied AS (
  SELECT id, title, url, score, author, "time", comments, document, embedding FROM src WHERE id IS NOT NULL AND document IS NOT NULL AND len(embedding) = 384 AND NOT isnan(ss) AND NOT isinf(ss) AND ss > 0
)
SELECT id, title, url, score, author, "time", comments, document, embedding FROM replica_index WHERE id NOT IN (SELECT id FROM copied)
UNION ALL
SELECT id, title, url, score, author, "time", comments, document, embedding FROM copied
