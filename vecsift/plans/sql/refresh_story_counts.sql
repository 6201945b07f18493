-- The stories index with the score and comment count of each story's latest capture.
WITH latest AS (
  SELECT CAST(id AS VARCHAR) AS id, score, descendants FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT v.id, title, url, CASE WHEN l.id IS NULL THEN v.score ELSE l.score END AS score, author, "time",
       CASE WHEN l.id IS NULL THEN comments ELSE descendants END AS comments, document, embedding
FROM vector_index v LEFT JOIN latest l ON l.id = v.id
