-- Requests answered from the whole text of all stories, each story ranked by its best passage of 500 characters.
WITH latest AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), pieces AS (
  SELECT CAST(id AS VARCHAR) AS id, title, url, part, coalesce(substr(text, 500 * part + 1, 500), '') AS passage
  FROM (SELECT *, unnest(range(greatest(1, (length(coalesce(text, '')) + 499) // 500))) AS part FROM latest WHERE type = 1 AND title <> '')
), docs AS (
  SELECT *, concat_ws(' | ', nullif(title, ''), 'URL: ' || nullif(url, ''), nullif(passage, '')) AS document FROM pieces
), reqs AS (
  SELECT request_id, query, coalesce(n, 10) AS k FROM search_requests
  WHERE query IS NOT NULL AND trim(query, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND (n IS NULL OR n BETWEEN 1 AND 50)
), texts AS (
  SELECT DISTINCT document AS body FROM docs UNION SELECT DISTINCT query FROM reqs
), hashes AS (
  SELECT body, CAST('0x' || substr(md5(w), 1, 8) AS BIGINT) AS h
  FROM (SELECT body, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS w FROM texts)
), slots AS (
  SELECT body, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM hashes GROUP BY ALL
), vectors AS (
  SELECT places.body AS body, list(CAST(coalesce(v, 0) AS DOUBLE) ORDER BY i) AS x, sum(v * v) AS xx
  FROM (SELECT b.body, r.i FROM (SELECT DISTINCT body FROM slots) b CROSS JOIN range(64) r(i)) places
  LEFT JOIN slots ON slots.body = places.body AND slot = i
  GROUP BY places.body
), scored AS (
  SELECT r.request_id AS query_id, r.k, docs.id, title, passage, part, round((1 + list_dot_product(q.x, d.x) / (sqrt(q.xx) * sqrt(d.xx))) / 2, 6) AS similarity
  FROM reqs r JOIN vectors q ON q.body = r.query CROSS JOIN docs JOIN vectors d ON d.body = docs.document
  WHERE q.xx > 0 AND d.xx > 0
), best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY query_id, id ORDER BY similarity DESC, part) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, id) AS rank FROM best
)
SELECT query_id, rank, id, title, passage, similarity FROM ranked WHERE rank <= k
