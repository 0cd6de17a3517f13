-- uses: destination_scan, clients_by_name, project_financials, page_fetch_audit
WITH matches AS (
    SELECT entity, record_key, arg_max(record_id, scan_pos) AS record_id
    FROM destination_scan
    WHERE record_id IS NOT NULL
    GROUP BY ALL
), sent AS (
    SELECT 'clients' AS entity, c.id::VARCHAR AS record_key, c.name, c.is_active, o.position
    FROM src_clients c JOIN clients_by_name o ON o.client_id = c.id
    UNION ALL BY NAME
    SELECT 'projects' AS entity, project_id::VARCHAR AS record_key, project_name AS name, is_active,
           position, link.record_id AS client_record_id, total_cost, total_billing
    FROM project_financials
    LEFT JOIN matches link ON link.entity = 'clients' AND link.record_key = client_id::VARCHAR
), batched AS (
    SELECT *, CASE WHEN record_id IS NULL THEN 'create' ELSE 'update' END AS action,
           (row_number() OVER (PARTITION BY entity, record_id IS NULL ORDER BY position) - 1) // 10
               AS batch_no
    FROM sent LEFT JOIN matches USING (entity, record_key)
)
SELECT entity, record_key, action, record_id,
       dense_rank() OVER (ORDER BY entity, action DESC, batch_no) - 1 AS call_no,
       name, is_active, client_record_id, total_cost, total_billing
FROM batched
WHERE NOT EXISTS (
    SELECT 1 FROM page_fetch_audit p
    WHERE p.entity IN ('clients', 'projects') AND p.status IN ('lost', 'broken')
)
