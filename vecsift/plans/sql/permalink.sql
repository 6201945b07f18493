-- Discussion link of every indexed story.
SELECT id, 'https://forum.example/item?id=' || id AS permalink FROM vector_index
