-- uses: priced_mutations, client_sync
SELECT p.source_id AS project_id, p.action, p.record_id AS old_record_id,
       c.action = 'create' AS client_is_new, c.record_id AS client_record_id,
       c.client_id AS linked_client_key, c.name AS linked_client_name, p.total_cost, p.total_billing
FROM priced_mutations p JOIN client_sync c ON c.client_id = p.client_id AND c.action <> 'keep'
