-- Current state of every archive item: the capture with the largest fetched_at.
SELECT id, type, "by", "time", title, url, text, score, descendants, parent, dead, fetched_at
FROM archive_items
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
