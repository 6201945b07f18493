-- The link shown for every indexed story.
SELECT id, CASE WHEN url IS NULL OR url = '' THEN 'https://forum.example/item?id=' || id ELSE url END AS display_url
FROM vector_index
