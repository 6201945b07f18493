-- The stories index after the latest valid write per id replaced its row.
WITH w0 AS (
  SELECT *, CASE WHEN time_raw IS NULL OR time_raw IN ('', '0') THEN NULL
            WHEN regexp_full_match(time_raw, '-?[0-9]+(\.[0-9]+)?')
              THEN make_timestamp(CAST(round(CAST(time_raw AS DECIMAL(38, 9)) * 1000000) AS BIGINT))
            WHEN regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN timezone('UTC', try_cast(time_raw AS TIMESTAMPTZ))
            WHEN regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(time_raw, 'T', ' ') AS TIMESTAMP) END AS parsed,
         list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss
  FROM index_writes
), w AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id'
            WHEN document IS NULL THEN 'null_document'
            WHEN time_raw IS NOT NULL AND time_raw NOT IN ('', '0') AND parsed IS NULL THEN 'bad_time'
            WHEN embedding IS NULL THEN 'null_vector'
            WHEN len(embedding) <> 384 THEN 'wrong_length'
            WHEN ss IS NULL OR isnan(ss) OR isinf(ss) THEN 'non_finite'
            WHEN ss = 0 THEN 'zero_vector' END AS reason FROM w0
), latest AS (
  SELECT * FROM w WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, title, url, score, author, "time", comments, document, embedding FROM vector_index WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, title, url, score, author, parsed AS "time", comments, document, embedding FROM latest
