-- uses: planned_mutations, stored_records
SELECT entity, count(source_id) AS source_rows,
       (SELECT count(*) FROM stored_records r WHERE r.entity = e.entity AND in_view)
           AS records_read,
       (SELECT count(*) FROM stored_records r
        WHERE r.entity = e.entity AND in_view AND r.record_key IS NULL) AS keyless,
       count(*) FILTER (action = 'update') AS updates,
       count(*) FILTER (action = 'create') AS creates,
       count(DISTINCT batch_no) FILTER (action = 'update') AS update_batches,
       count(DISTINCT batch_no) FILTER (action = 'create') AS create_batches,
       count(client_id) FILTER (client_record_id IS NULL) AS unresolved_links,
       200 * (update_batches + create_batches) AS paced_ms
FROM (VALUES ('clients'), ('projects')) e(entity) LEFT JOIN planned_mutations USING (entity)
GROUP BY entity
