-- The projects whose client is in the source.
SELECT * FROM src_projects WHERE client_id IN (SELECT id FROM src_clients)
