-- uses: priced_mutations
SELECT p.source_id AS project_id, p.record_id AS old_record_id,
       CASE WHEN p.client_record_id IS NULL THEN 2 ELSE 1 END AS link_run,
       p.client_id AS linked_client_key, c.name AS linked_client_name, p.name AS project_name,
       p.total_cost, p.total_billing
FROM priced_mutations p JOIN src_clients c ON c.id::VARCHAR = p.client_id
