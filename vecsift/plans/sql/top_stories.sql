-- The stories a default build indexes: latest capture per id, filtered, top 10000.
WITH latest AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), passing AS (
  SELECT id, title, url, text, score, "by" AS author, "time", descendants AS comments
  FROM latest
  WHERE type = 1 AND title IS NOT NULL AND title <> '' AND score >= 10
    AND "time" >= TIMESTAMP '2023-01-01 00:00:00'
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, "time" DESC, id) AS BIGINT) AS position,
       id, title, url, text, score, author, "time", comments
FROM passing
ORDER BY score DESC, "time" DESC, id
LIMIT 10000
