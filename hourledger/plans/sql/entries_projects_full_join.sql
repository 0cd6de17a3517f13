-- uses: entry_amounts
SELECT e.entry_id, e.project_id AS entry_project_id, e.hours, e.cost, e.billing,
       p.id AS project_id, p.name AS project_name, p.client_id, c.name AS client_name,
       c.id IS NOT NULL AS synced
FROM entry_amounts e
FULL JOIN src_projects p ON p.id = e.project_id
LEFT JOIN src_clients c ON c.id = p.client_id
