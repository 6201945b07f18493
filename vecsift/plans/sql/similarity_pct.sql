-- Similarity of each logged write's vector to the stored one, and its percentage text.
WITH w AS (
  SELECT seq, id, embedding::DOUBLE[] AS v, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss
  FROM index_writes WHERE len(embedding) = 384
), s AS (
  SELECT id, embedding::DOUBLE[] AS v, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss
  FROM vector_index WHERE len(embedding) = 384
), pairs AS (
  SELECT w.seq, w.id, (1 + list_dot_product(w.v, s.v) / (sqrt(w.ss) * sqrt(s.ss))) / 2 AS similarity
  FROM w JOIN s USING (id)
  WHERE NOT isnan(w.ss) AND NOT isinf(w.ss) AND w.ss > 0 AND NOT isnan(s.ss) AND NOT isinf(s.ss) AND s.ss > 0
)
SELECT seq, id, similarity, printf('%.1f', similarity * 100) AS similarity_pct FROM pairs
