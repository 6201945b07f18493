-- Documents held by every defined index.
WITH names AS (SELECT DISTINCT index_name FROM index_defs),
counts AS (
  SELECT 'stories' AS index_name, count(*) AS docs FROM vector_index
  UNION ALL SELECT 'stories_replica', count(*) FROM replica_index
)
SELECT n.index_name, CAST(coalesce(c.docs, 0) AS BIGINT) AS docs, coalesce(c.docs, 0) = 0 AS empty
FROM names n LEFT JOIN counts c USING (index_name)
