-- uses: last_record_per_key
SELECT p.record_id, p.client_id, p.client_record_id, k.record_id AS expected_record_id,
       CASE WHEN p.client_record_id IS NULL THEN 'unset'
            WHEN c.record_id IS NULL THEN 'dangling'
            WHEN (c.client_id = p.client_id) IS NOT TRUE THEN 'wrong_client'
            WHEN NOT c.in_view THEN 'hidden'
            WHEN c.record_id <> k.record_id THEN 'shadowed'
            ELSE 'ok' END AS status
FROM dest_projects p
LEFT JOIN dest_clients c ON c.record_id = p.client_record_id
LEFT JOIN last_record_per_key k ON k.entity = 'clients' AND k.record_key = p.client_id
WHERE p.in_view
