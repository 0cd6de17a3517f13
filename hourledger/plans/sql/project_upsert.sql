-- uses: priced_mutations
SELECT source_id AS project_id, action, record_id, client_id::BIGINT AS client_id, client_record_id,
       name AS project_name, is_active, total_cost, total_billing, position
FROM priced_mutations
WHERE entity = 'projects'
