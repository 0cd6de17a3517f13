-- uses: project_payloads
SELECT project_id, link_json FROM project_payloads
