-- The records of both destination tables under common column names.
SELECT 'clients' AS entity, record_id, scan_pos, in_view, client_id AS record_key, name, is_active,
       notes
FROM dest_clients
UNION ALL BY NAME
SELECT 'projects' AS entity, record_id, scan_pos, in_view, project_id AS record_key,
       project_name AS name, is_active, notes, client_id, client_record_id, total_cost,
       total_billing
FROM dest_projects
