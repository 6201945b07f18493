-- Rows of each index counted by the first problem of their stored vector.
WITH dims AS (
  SELECT index_name, CAST(value AS INTEGER) AS dim FROM index_defs
  WHERE setting = 'mappings.properties.embedding.dimension'
), rows_ AS (
  SELECT 'stories' AS index_name, id, document, embedding FROM vector_index
  UNION ALL SELECT 'stories_replica', id, document, embedding FROM replica_index
), checked AS (
  SELECT r.index_name, r.id, r.document, r.embedding, d.dim,
         list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[]) AS ss
  FROM rows_ r JOIN dims d USING (index_name)
)
SELECT index_name, CASE WHEN id IS NULL THEN 'null_id'
            WHEN document IS NULL THEN 'null_document'
            WHEN embedding IS NULL THEN 'null_vector'
            WHEN len(embedding) <> dim THEN 'wrong_length'
            WHEN ss IS NULL OR isnan(ss) OR isinf(ss) THEN 'non_finite'
            WHEN ss = 0 THEN 'zero_vector'
            ELSE 'ok' END AS status, CAST(count(*) AS BIGINT) AS rows
FROM checked GROUP BY ALL
