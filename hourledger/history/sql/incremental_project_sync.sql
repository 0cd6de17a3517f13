-- uses: project_financials, merged_totals, last_record_per_key
WITH merged_projects AS (
    SELECT id AS project_id, name, is_active, client_id
    FROM src_projects
    WHERE id NOT IN (SELECT project_id FROM project_changes)
    UNION ALL
    SELECT project_id, name, is_active, client_id
    FROM project_changes
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY change_id DESC) = 1
        AND NOT is_deleted
), altered AS (
    SELECT project_id, n.* EXCLUDE (project_id),
           CASE WHEN o.project_id IS NULL THEN 'added'
                WHEN n.project_id IS NULL THEN 'removed' ELSE 'changed' END AS reason
    FROM project_financials o
    FULL JOIN (
        SELECT * FROM merged_projects LEFT JOIN merged_totals USING (project_id)
        WHERE client_id IN (SELECT id FROM src_clients)
    ) n USING (project_id)
    WHERE o.project_name IS DISTINCT FROM n.name OR o.is_active IS DISTINCT FROM n.is_active
       OR o.client_id IS DISTINCT FROM n.client_id OR o.total_cost IS DISTINCT FROM n.total_cost
       OR o.total_billing IS DISTINCT FROM n.total_billing
)
SELECT project_id, reason,
       CASE WHEN reason = 'removed' THEN 'none'
            WHEN own.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
       own.record_id, name AS project_name, is_active, client_id,
       link.record_id AS client_record_id, total_cost, total_billing
FROM altered
LEFT JOIN last_record_per_key own
       ON own.entity = 'projects' AND own.record_key = project_id::VARCHAR
LEFT JOIN last_record_per_key link
       ON link.entity = 'clients' AND link.record_key = client_id::VARCHAR
