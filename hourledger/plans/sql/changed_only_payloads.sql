-- uses: changed_fields
SELECT entity, record_id, count(*)::INT AS field_count,
       json_object(
           'id', record_id,
           'fields', map(list(label ORDER BY place), list(value ORDER BY place))
       )::VARCHAR AS payload
FROM (
    SELECT *,
           CASE field_name WHEN 'is_active' THEN to_json(new_text = 'true')
                           WHEN 'client_record_id' THEN json_array(new_text)
                           ELSE coalesce(to_json(new_text), to_json(new_amount)) END AS value
    FROM changed_fields
)
JOIN (
    VALUES (1, 'name', 'Name'), (1, 'project_name', 'Project Name'),
           (2, 'client_record_id', 'Client Name'), (3, 'is_active', 'Is Active?'),
           (4, 'client_id', 'client_id'), (5, 'total_cost', 'total_cost'),
           (6, 'total_billing', 'total_billing')
) labels(place, field_name, label) USING (field_name)
GROUP BY entity, record_id
