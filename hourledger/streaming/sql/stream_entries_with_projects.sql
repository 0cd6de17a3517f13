SELECT DISTINCT e.change_id, e.entry_id, e.project_id, p.client_id,
       greatest(e.loaded_at, p.loaded_at) AS released_at, released_at > e.loaded_at AS waited
FROM entry_changes e
JOIN (
    SELECT id AS project_id, client_id, NULL::TIMESTAMP AS loaded_at FROM src_projects
    UNION ALL
    SELECT project_id, client_id, loaded_at
    FROM project_changes
    WHERE NOT is_deleted AND project_id NOT IN (SELECT id FROM src_projects)
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY loaded_at, change_id) = 1
) p USING (project_id)
WHERE NOT e.is_deleted
