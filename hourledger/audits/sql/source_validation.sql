SELECT source_table, id, problem
FROM (
    SELECT 'src_clients' AS source_table, id,
           CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'blank_name' END AS problem
    FROM src_clients
    UNION ALL
    SELECT 'src_projects', id, unnest([
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'blank_name' END,
        CASE WHEN client_id IS NULL THEN 'no_client'
             WHEN client_id NOT IN (SELECT id FROM src_clients) THEN 'unknown_client' END,
        CASE WHEN created_at IS NULL THEN 'no_created_at' END
    ])
    FROM src_projects
    UNION ALL
    SELECT 'time_entries', id, unnest([
        CASE WHEN project_id IS NULL THEN 'no_project'
             WHEN project_id NOT IN (SELECT id FROM src_projects) THEN 'unknown_project' END,
        CASE WHEN isfinite(hours) IS NOT TRUE THEN 'no_hours'
             WHEN abs(hours) > 24 THEN 'over_24_hours' END
    ])
    FROM time_entries
)
WHERE problem IS NOT NULL
