SELECT name, id AS client_id, is_active FROM src_clients
