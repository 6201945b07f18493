-- The stories definition without instance settings, under the name stories_copy.
SELECT 'stories_copy' AS index_name, setting, value
FROM (SELECT DISTINCT setting, value FROM index_defs WHERE index_name = 'stories')
WHERE setting NOT IN ('index.creation_date', 'index.uuid', 'index.provided_name',
                      'index.number_of_replicas', 'index.max_result_window')
  AND NOT starts_with(setting, 'index.version.')
  AND NOT starts_with(setting, 'index.routing.')
  AND NOT starts_with(setting, 'index.blocks.')
