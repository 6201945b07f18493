-- The replica recreated from the valid stories rows.
WITH src AS (
  SELECT *, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss FROM vector_index
)
SELECT id, title, url, score, author, "time", comments, document, embedding FROM src WHERE id IS NOT NULL AND document IS NOT NULL AND len(embedding) = 384 AND NOT isnan(ss) AND NOT isinf(ss) AND ss > 0
