-- Search requests that cannot be answered, with the first reason that applies.
WITH r AS (
  SELECT s.request_id, s.query, s.n, v.request_id AS has_vec, v.model, v.embedding,
         list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS ss
  FROM search_requests s LEFT JOIN request_vectors v USING (request_id)
)
SELECT request_id,
  CASE
    WHEN query IS NULL OR trim(query, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty_query'
    WHEN n IS NOT NULL AND (n < 1 OR n > 50) THEN 'bad_n'
    WHEN has_vec IS NULL THEN 'no_vector'
    WHEN model <> 'text-encoder-small' THEN 'other_encoder'
    WHEN embedding IS NULL OR len(embedding) <> 384 OR ss IS NULL OR isnan(ss) OR isinf(ss) OR ss = 0
      THEN 'bad_vector'
  END AS reason
FROM r
WHERE reason IS NOT NULL
