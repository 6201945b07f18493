-- Request counts per normalised query text (trimmed, lower case, single spaces).
WITH q AS (
  SELECT regexp_replace(lower(trim(query, ' ' || chr(9) || chr(10) || chr(13))), '\s+', ' ', 'g') AS query_text, asked_at
  FROM search_requests WHERE query IS NOT NULL
)
SELECT query_text, CAST(count(*) AS BIGINT) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM q WHERE query_text <> '' GROUP BY query_text
