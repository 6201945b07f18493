-- Top n stories per request among those by one author.
WITH req AS (
  SELECT s.request_id AS query_id, coalesce(s.n, 10) AS k, v.embedding::DOUBLE[] AS qv,
         list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS qss
  FROM search_requests s JOIN request_vectors v USING (request_id)
  WHERE s.query IS NOT NULL AND trim(s.query, ' ' || chr(9) || chr(10) || chr(13)) <> ''
    AND (s.n IS NULL OR s.n BETWEEN 1 AND 50)
    AND v.model = 'text-encoder-small' AND len(v.embedding) = 384
), req_ok AS (
  SELECT * FROM req WHERE NOT isnan(qss) AND NOT isinf(qss) AND qss > 0
), idx AS (
  SELECT *, embedding::DOUBLE[] AS xv,
         list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS xss
  FROM vector_index WHERE len(embedding) = 384
), idx_ok AS (
  SELECT * FROM idx WHERE NOT isnan(xss) AND NOT isinf(xss) AND xss > 0 AND (author = 'linkrelay_bot')
), scored AS (
  SELECT q.query_id, q.k, i.id, i.title, i.url, i.score, i.author, i."time", i.comments,
         (1 + list_dot_product(q.qv, i.xv) / (sqrt(q.qss) * sqrt(i.xss))) / 2 AS similarity
  FROM req_ok q CROSS JOIN idx_ok i
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, id) AS rank
  FROM scored
)
SELECT query_id, CAST(rank AS BIGINT) AS rank, id, title, url, score, author,
       CASE WHEN "time" IS NULL THEN NULL
            WHEN microsecond("time") % 1000000 = 0 THEN strftime("time", '%Y-%m-%dT%H:%M:%S')
            ELSE strftime("time", '%Y-%m-%dT%H:%M:%S.%f') END AS "time",
       comments, similarity
FROM ranked WHERE rank <= k
