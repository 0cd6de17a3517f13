SELECT id AS client_id, name, row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS position
FROM src_clients
