-- Stories outside the index that would stand in the results of logged requests.
WITH latest AS (
  SELECT * FROM archive_items
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), docs AS (
  SELECT id, document, false AS absent FROM vector_index
  UNION ALL
  SELECT CAST(id AS VARCHAR),
         concat_ws(' | ', nullif(title, ''), 'URL: ' || nullif(url, ''), nullif(substr(text, 1, 500), '')), true
  FROM latest
  WHERE type = 1 AND title <> '' AND CAST(id AS VARCHAR) NOT IN (SELECT id FROM vector_index WHERE id IS NOT NULL)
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
), ranked AS (
  SELECT r.request_id, r.k, docs.id, document, absent,
         row_number() OVER (PARTITION BY r.request_id ORDER BY round((1 + list_dot_product(q.x, d.x) / (sqrt(q.xx) * sqrt(d.xx))) / 2, 6) DESC, docs.id) AS rank
  FROM reqs r JOIN vectors q ON q.body = r.query CROSS JOIN docs JOIN vectors d ON d.body = docs.document
  WHERE q.xx > 0 AND d.xx > 0
)
SELECT id, document, count(*) AS requests, min(rank) AS best_rank
FROM ranked WHERE absent AND rank <= k GROUP BY id, document
