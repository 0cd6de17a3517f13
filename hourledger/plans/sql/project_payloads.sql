-- uses: project_upsert
SELECT project_id, action,
       CASE WHEN action = 'update' THEN json_object('id', record_id, 'fields', fields)
            ELSE json_object('fields', struct_concat({'project_id': project_id::VARCHAR}, fields))
       END::VARCHAR AS payload,
       record_id AS sent_id, CASE WHEN action = 'create' THEN project_id::VARCHAR END AS sent_key,
       project_name AS sent_name, total_cost AS sent_cost, total_billing AS sent_billing,
       CASE WHEN action = 'create' THEN 7 ELSE 6 END AS field_count,
       (project_name IS NULL)::INT + (is_active IS NULL)::INT + (total_cost IS NULL)::INT
           + (total_billing IS NULL)::INT AS null_fields,
       json_array(client_record_id)::VARCHAR AS link_json
FROM (
    SELECT *,
           {'Project Name': project_name, 'Client Name': [client_record_id],
            'Is Active?': is_active, 'client_id': client_id::VARCHAR,
            'total_cost': total_cost, 'total_billing': total_billing} AS fields
    FROM project_upsert
)
