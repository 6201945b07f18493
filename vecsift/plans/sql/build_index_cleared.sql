-- A cleared build: top archive stories embedded with the 64-slot word-hashing encoder.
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
),
doc_tok AS (
  SELECT id AS k, unnest(regexp_extract_all(lower(document), '[\p{L}\p{N}]+')) AS w FROM docs
), doc_h AS (
  SELECT k, CAST('0x' || substr(md5(w), 1, 8) AS BIGINT) AS h FROM doc_tok
), doc_slots AS (
  SELECT k, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM doc_h GROUP BY ALL
), doc_vec AS (
  SELECT s.id AS k, list(CAST(coalesce(sl.v, 0) AS FLOAT) ORDER BY r.i) AS embedding
  FROM docs s CROSS JOIN range(64) r(i)
  LEFT JOIN doc_slots sl ON sl.k = s.id AND sl.slot = r.i
  GROUP BY s.id
)
SELECT d.id, d.title, d.url, d.score, d.author, d."time", d.comments, d.document, v.embedding
FROM docs d JOIN doc_vec v ON v.k = d.id
WHERE list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) > 0
