-- Counts of an append-mode copy of the stories index into the replica.
WITH src AS (
  SELECT *, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss FROM vector_index
), copied AS (
  SELECT id FROM src WHERE id IS NOT NULL AND document IS NOT NULL AND len(embedding) = 384 AND NOT isnan(ss) AND NOT isinf(ss) AND ss > 0
)
SELECT CAST((SELECT count(*) FROM src) AS BIGINT) AS source_count,
       CAST((SELECT count(*) FROM copied) AS BIGINT) AS success_count,
       CAST((SELECT count(*) FROM src) - (SELECT count(*) FROM copied) AS BIGINT) AS error_count,
       CAST((SELECT count(*) FROM (SELECT id FROM replica_index UNION SELECT id FROM copied)) AS BIGINT) AS final_count
