-- The stories index after a clear: no rows, nine typed columns.
SELECT id, title, url, score, author, "time", comments, document, embedding FROM vector_index WHERE FALSE
