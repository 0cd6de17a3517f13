-- uses: planned_mutations, changed_only_payloads, client_payloads, project_payloads
WITH sent AS (
    SELECT entity, record_key, action, record_id, position, payload
    FROM planned_mutations JOIN changed_only_payloads USING (entity, record_id)
    UNION ALL
    SELECT entity, record_key, action, record_id, position, payload
    FROM planned_mutations
    JOIN (
        SELECT 'clients' AS entity, client_id AS source_id, payload FROM client_payloads
        UNION ALL
        SELECT 'projects', project_id, payload FROM project_payloads
    ) USING (entity, source_id)
    WHERE action = 'create'
), batched AS (
    SELECT *, payload::JSON -> 'fields' AS fields,
           (row_number() OVER (PARTITION BY entity, action ORDER BY position) - 1) // 10 AS batch_no
    FROM sent
)
SELECT entity, record_key, action, record_id,
       dense_rank() OVER (ORDER BY entity, action DESC, batch_no) - 1 AS call_no, payload,
       array_to_string(list_sort(json_keys(fields)), ',') AS sent_fields,
       coalesce(fields ->> 'Name', fields ->> 'Project Name') AS name,
       (fields ->> 'Is Active?')::BOOLEAN AS is_active,
       fields ->> '$."Client Name"[0]' AS client_record_id,
       (fields ->> 'total_cost')::DOUBLE AS total_cost,
       (fields ->> 'total_billing')::DOUBLE AS total_billing
FROM batched
