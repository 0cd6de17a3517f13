-- uses: planned_mutations
SELECT entity, source_id, action, record_id, client_record_id FROM planned_mutations
