-- uses: project_sync
SELECT project_id, * EXCLUDE (action, ref, project_id) FROM project_sync WHERE action = 'create'
