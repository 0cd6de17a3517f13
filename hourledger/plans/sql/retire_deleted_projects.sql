WITH last_changes AS (
    SELECT project_id, arg_max(is_deleted, change_id) AS is_deleted,
           arg_max(changed_at, change_id) AS changed_at
    FROM project_changes
    GROUP BY ALL
), existing AS (
    SELECT project_id AS id FROM last_changes WHERE NOT is_deleted
    UNION ALL
    SELECT id FROM src_projects WHERE id NOT IN (SELECT project_id FROM last_changes)
), judged AS (
    SELECT *,
           in_view AND TRY_CAST(project_id AS BIGINT)::VARCHAR = project_id
                   AND project_id NOT IN (SELECT id::VARCHAR FROM existing) AS retired
    FROM dest_projects
)
SELECT r.record_id, CASE WHEN retired THEN 'archive' ELSE 'destination' END AS location,
       CASE WHEN retired THEN c.changed_at END AS deleted_at, r.* EXCLUDE (record_id, retired)
FROM judged r LEFT JOIN last_changes c ON c.project_id::VARCHAR = r.project_id
