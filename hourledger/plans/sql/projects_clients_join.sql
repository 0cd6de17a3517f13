-- uses: entries_projects_full_join
SELECT d.* EXCLUDE (synced) FROM entries_projects_full_join d JOIN src_clients c ON c.id = client_id
