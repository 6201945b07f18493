-- Requests answered from stored documents, all embedded by word hashing.
WITH docs AS (
  SELECT id, title, url, score, author, "time", comments, document FROM vector_index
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
),
idx AS (
  SELECT d.*, v.embedding::DOUBLE[] AS xv, list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS xss
  FROM docs d JOIN doc_vec v ON v.k = d.id
), reqs AS (
  SELECT request_id, query, coalesce(n, 10) AS k FROM search_requests
  WHERE query IS NOT NULL AND trim(query, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND (n IS NULL OR n BETWEEN 1 AND 50)
),
q_tok AS (
  SELECT request_id AS k, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS w FROM reqs
), q_h AS (
  SELECT k, CAST('0x' || substr(md5(w), 1, 8) AS BIGINT) AS h FROM q_tok
), q_slots AS (
  SELECT k, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM q_h GROUP BY ALL
), q_vec AS (
  SELECT s.request_id AS k, list(CAST(coalesce(sl.v, 0) AS FLOAT) ORDER BY r.i) AS embedding
  FROM reqs s CROSS JOIN range(64) r(i)
  LEFT JOIN q_slots sl ON sl.k = s.request_id AND sl.slot = r.i
  GROUP BY s.request_id
),
req AS (
  SELECT r.request_id AS query_id, r.k, v.embedding::DOUBLE[] AS qv,
         list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS qss
  FROM reqs r JOIN q_vec v ON v.k = r.request_id
), scored AS (
  SELECT q.query_id, q.k, i.id, i.title, i.url, i.score, i.author, i."time", i.comments,
         round((1 + list_dot_product(q.qv, i.xv) / (sqrt(q.qss) * sqrt(i.xss))) / 2, 6) AS similarity
  FROM req q CROSS JOIN idx i WHERE q.qss > 0 AND i.xss > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS BIGINT) AS rank, id, title, url, score, author,
       CASE WHEN "time" IS NULL THEN NULL
            WHEN microsecond("time") % 1000000 = 0 THEN strftime("time", '%Y-%m-%dT%H:%M:%S')
            ELSE strftime("time", '%Y-%m-%dT%H:%M:%S.%f') END AS "time",
       comments, similarity
FROM ranked WHERE rank <= k
