-- uses: planned_mutations, clients_by_name
SELECT o.client_id, m.name, m.is_active, m.action, m.record_id, o.position
FROM planned_mutations m JOIN clients_by_name o ON o.client_id = m.source_id
WHERE m.entity = 'clients'
