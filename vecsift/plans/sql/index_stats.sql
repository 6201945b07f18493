-- Document count of the stories index and its recorded encoder.
SELECT CAST(count(*) AS BIGINT) AS total_stories,
       (SELECT value FROM index_defs WHERE index_name = 'stories' AND setting = 'mappings._meta.encoder') AS model
FROM vector_index
