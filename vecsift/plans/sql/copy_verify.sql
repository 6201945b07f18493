-- Ids where the stories index and its replica disagree.
SELECT coalesce(s.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN 'only_in_source'
       WHEN s.id IS NULL THEN 'only_in_replica'
       ELSE 'different' END AS status
FROM vector_index s FULL OUTER JOIN replica_index r ON s.id = r.id
WHERE r.id IS NULL OR s.id IS NULL OR s.title IS DISTINCT FROM r.title OR s.url IS DISTINCT FROM r.url OR s.score IS DISTINCT FROM r.score OR s.author IS DISTINCT FROM r.author OR s."time" IS DISTINCT FROM r."time" OR s.comments IS DISTINCT FROM r.comments OR s.document IS DISTINCT FROM r.document OR s.embedding IS DISTINCT FROM r.embedding
