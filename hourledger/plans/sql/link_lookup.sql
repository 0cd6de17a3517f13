-- uses: project_upsert
SELECT project_id, client_id, client_record_id FROM project_upsert
