-- Word-hashing vectors of every logged query text, as typed.
WITH q AS (SELECT request_id, query FROM search_requests WHERE query IS NOT NULL),
q_tok AS (
  SELECT request_id AS k, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS w FROM q
), q_h AS (
  SELECT k, CAST('0x' || substr(md5(w), 1, 8) AS BIGINT) AS h FROM q_tok
), q_slots AS (
  SELECT k, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM q_h GROUP BY ALL
), q_vec AS (
  SELECT s.request_id AS k, list(CAST(coalesce(sl.v, 0) AS FLOAT) ORDER BY r.i) AS embedding
  FROM q s CROSS JOIN range(64) r(i)
  LEFT JOIN q_slots sl ON sl.k = s.request_id AND sl.slot = r.i
  GROUP BY s.request_id
)
SELECT k AS request_id, embedding FROM q_vec
