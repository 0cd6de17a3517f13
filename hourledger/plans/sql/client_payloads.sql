-- uses: client_upsert
SELECT client_id, action,
       CASE WHEN action = 'update' THEN json_object('id', record_id, 'fields', fields)
            ELSE json_object('fields', fields) END::VARCHAR AS payload,
       record_id AS sent_id, client_id::VARCHAR AS sent_key, name AS sent_name,
       is_active AS sent_active, (name IS NULL)::INT + (is_active IS NULL)::INT AS null_fields
FROM (
    SELECT *,
           json_object('Name', name, 'client_id', client_id::VARCHAR, 'Is Active?', is_active)
               AS fields
    FROM client_upsert
)
