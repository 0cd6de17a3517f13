-- uses: last_record_per_key
WITH winners AS (
    SELECT c.project_id::VARCHAR AS project_id, c.client_id::VARCHAR AS client_id,
           c.name AS project_name, link.record_id AS client_record_id, c.is_active, c.change_id,
           own.record_id
    FROM project_changes c
    LEFT JOIN last_record_per_key own
           ON own.entity = 'projects' AND own.record_key = c.project_id::VARCHAR
    LEFT JOIN last_record_per_key link
           ON link.entity = 'clients' AND link.record_key = c.client_id::VARCHAR
    WHERE NOT c.is_deleted AND c.client_id IN (SELECT id FROM src_clients)
    QUALIFY row_number() OVER (PARTITION BY c.project_id ORDER BY c.change_id DESC) = 1
)
SELECT CASE WHEN w.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
       coalesce(w.record_id, w.project_id) AS ref, w.* EXCLUDE (change_id, record_id),
       r.total_cost, r.total_billing, r.notes, w.change_id AS last_change_id
FROM winners w LEFT JOIN dest_projects r ON r.record_id = w.record_id
UNION ALL BY NAME
SELECT 'keep' AS action, record_id AS ref, * EXCLUDE (record_id, scan_pos, in_view)
FROM dest_projects ANTI JOIN winners USING (record_id)
