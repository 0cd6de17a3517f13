-- uses: priced_mutations, stored_records
SELECT entity, record_id, f[1] AS field_name, f[2] AS old_text, f[3] AS new_text,
       f[4] AS old_amount, f[5] AS new_amount
FROM (
    SELECT entity, record_id, unnest([
        (CASE entity WHEN 'clients' THEN 'name' ELSE 'project_name' END, r.name, m.name,
         NULL::DOUBLE, NULL::DOUBLE),
        ('is_active', r.is_active::VARCHAR, m.is_active::VARCHAR, NULL, NULL),
        ('client_id', r.client_id, m.client_id, NULL, NULL),
        ('client_record_id', r.client_record_id, m.client_record_id, NULL, NULL),
        ('total_cost', NULL, NULL, r.total_cost, m.total_cost),
        ('total_billing', NULL, NULL, r.total_billing, m.total_billing)
    ]) AS f
    FROM priced_mutations m JOIN stored_records r USING (entity, record_id)
)
WHERE old_text IS DISTINCT FROM new_text OR old_amount IS DISTINCT FROM new_amount
