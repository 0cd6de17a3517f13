-- Every client and synced project with its match, its link and its place in the write order.
-- uses: synced_projects, last_record_per_key
SELECT *, (position - 1) // 10 AS batch_no
FROM (
    SELECT s.entity, s.id AS source_id, s.id::VARCHAR AS record_key, s.name, s.is_active,
           s.client_id::VARCHAR AS client_id, own.record_id, link.record_id AS client_record_id,
           CASE WHEN own.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
           row_number() OVER (
               PARTITION BY s.entity, own.record_id IS NULL
               ORDER BY CASE WHEN s.entity = 'clients' THEN s.name END ASC NULLS LAST,
                        s.created_at DESC NULLS FIRST, s.id
           ) AS position
    FROM (
        SELECT 'clients' AS entity, id, name, is_active FROM src_clients
        UNION ALL BY NAME
        SELECT 'projects' AS entity, id, name, is_active, client_id, created_at FROM synced_projects
    ) s
    LEFT JOIN last_record_per_key own ON own.entity = s.entity AND own.record_key = s.id::VARCHAR
    LEFT JOIN last_record_per_key link
           ON link.entity = 'clients' AND link.record_key = s.client_id::VARCHAR
)
