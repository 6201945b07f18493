-- Indexed stories sharing an identical usable vector with another story.
WITH ok AS (
  SELECT id, embedding, list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) AS ss
  FROM vector_index WHERE len(embedding) = 384
), rows_ AS (
  SELECT id, embedding FROM ok WHERE NOT isnan(ss) AND NOT isinf(ss) AND ss > 0
), groups AS (
  SELECT embedding, min(id) AS repost_of, count(*) AS group_size FROM rows_ GROUP BY embedding HAVING count(*) > 1
)
SELECT r.id, g.repost_of, CAST(g.group_size AS BIGINT) AS group_size
FROM rows_ r JOIN groups g ON r.embedding = g.embedding
