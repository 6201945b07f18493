-- An index filled from documents, job offers and logged writes in turn; the last accepted row of an id stays.
WITH jobs AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), sent AS (
  SELECT 1 AS feed, doc_id AS seq, CAST(doc_id AS VARCHAR) AS story, '' AS title, '' AS url, 0 AS score, '' AS author,
         CAST(NULL AS TIMESTAMP) AS "time", 0 AS comments, text AS document, false AS bad_time
  FROM documents
  UNION ALL
  SELECT 2, id, CAST(id AS VARCHAR), title, url, 0, "by", nullif("time", TIMESTAMP '1970-01-01 00:00:00'), 0, title, false
  FROM jobs WHERE type = 3
  UNION ALL
  SELECT 3, seq, id, title, url, score, author, parsed, comments, document,
         time_raw IS NOT NULL AND time_raw NOT IN ('', '0') AND parsed IS NULL
  FROM (SELECT *, CASE WHEN time_raw IS NULL OR time_raw IN ('', '0') THEN NULL
            WHEN regexp_full_match(time_raw, '-?[0-9]+(\.[0-9]+)?')
              THEN make_timestamp(CAST(round(CAST(time_raw AS DECIMAL(38, 9)) * 1000000) AS BIGINT))
            WHEN regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN timezone('UTC', try_cast(time_raw AS TIMESTAMPTZ))
            WHEN regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(time_raw, 'T', ' ') AS TIMESTAMP) END AS parsed FROM index_writes)
), docs AS (
  SELECT *, row_number() OVER () AS id FROM sent WHERE story IS NOT NULL AND document IS NOT NULL AND NOT bad_time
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
SELECT story AS id, title, url, score, author, "time", comments, document, embedding
FROM docs JOIN doc_vec ON k = docs.id
WHERE list_dot_product(embedding, embedding) > 0
QUALIFY row_number() OVER (PARTITION BY story ORDER BY feed DESC, seq DESC) = 1
