-- Stories a default build would add to or change in the stories index.
WITH latest AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), stories AS (
  SELECT id, title, url, text, score, "by" AS author, "time", descendants AS comments
  FROM latest
  WHERE type = 1 AND title IS NOT NULL AND title <> '' AND score >= 10 AND "time" >= TIMESTAMP '2023-01-01 00:00:00'
  ORDER BY score DESC, "time" DESC, id
  LIMIT 10000
), docs AS (
  SELECT CAST(id AS VARCHAR) AS id, title, url, score, author, "time", comments,
         concat_ws(' | ', nullif(title, ''), 'URL: ' || nullif(url, ''), nullif(substr(text, 1, 500), '')) AS document
  FROM stories
)
SELECT d.id, CASE WHEN i.id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM docs d LEFT JOIN vector_index i ON i.id = d.id
WHERE i.id IS NULL OR d.title IS DISTINCT FROM i.title OR d.url IS DISTINCT FROM i.url OR d.score IS DISTINCT FROM i.score OR d.author IS DISTINCT FROM i.author OR d."time" IS DISTINCT FROM i."time" OR d.comments IS DISTINCT FROM i.comments OR d.document IS DISTINCT FROM i.document
