-- Documents of all indexes that a copy to another store accepts.
WITH dims AS (
  SELECT index_name, CAST(value AS INT) AS dim FROM index_defs
  WHERE setting = 'mappings.properties.embedding.dimension'
), stored AS (
  SELECT 'stories' AS index_name, * FROM vector_index
  UNION ALL BY NAME
  SELECT 'stories_replica' AS index_name, * FROM replica_index
), checked AS (
  SELECT s.*, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss
  FROM stored s JOIN dims USING (index_name) WHERE len(embedding) = dim
)
SELECT index_name, id, title, url, score, author, "time", comments, document, embedding
FROM checked WHERE isfinite(ss) AND ss > 0
