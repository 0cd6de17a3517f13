-- uses: stored_records, planned_mutations
SELECT entity, record_id, record_key, name,
       CASE WHEN entity = 'projects' AND record_key IN (SELECT id::VARCHAR FROM src_projects)
            THEN 'client_missing' ELSE 'not_in_source' END AS reason,
       CASE WHEN entity = 'clients' THEN
           (SELECT count(*) FROM dest_projects p WHERE p.client_record_id = r.record_id)
       END AS linked_projects
FROM stored_records r ANTI JOIN planned_mutations USING (entity, record_key)
WHERE in_view AND record_key IS NOT NULL
