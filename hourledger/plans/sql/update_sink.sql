-- uses: project_sync
SELECT record_id, action = 'update' AS updated, * EXCLUDE (action, ref, record_id)
FROM project_sync
WHERE action <> 'create'
