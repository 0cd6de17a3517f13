-- uses: project_payloads
SELECT project_id, payload FROM project_payloads WHERE action = 'create'
