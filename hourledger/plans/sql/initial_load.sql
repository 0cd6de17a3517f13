-- uses: clients_by_name, project_financials
SELECT entity, id::VARCHAR AS record_key,
       'rec' || left(sha256(concat_ws(':', entity, id, position - 1)), 28) AS record_id,
       (position - 1) // 10 AS batch_no, name, is_active, client_id::VARCHAR AS client_id,
       NULL::VARCHAR AS client_record_id, total_cost, total_billing
FROM (
    SELECT 'clients' AS entity, c.id, c.name, c.is_active, o.position
    FROM src_clients c JOIN clients_by_name o ON o.client_id = c.id
    UNION ALL BY NAME
    SELECT 'projects' AS entity, project_id AS id, project_name AS name, is_active, position,
           client_id, total_cost, total_billing
    FROM project_financials
)
