-- Both indexes without the documents whose archive item is dead in its latest capture.
WITH latest AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), both_indexes AS (
  SELECT 'stories' AS index_name, * FROM vector_index
  UNION ALL BY NAME
  SELECT 'stories_replica' AS index_name, * FROM replica_index
)
SELECT index_name, id, title, url, score, author, "time", comments, document, embedding
FROM both_indexes
WHERE id IS NULL OR id NOT IN (SELECT CAST(id AS VARCHAR) FROM latest WHERE dead AND id IS NOT NULL)
