-- uses: planned_mutations
SELECT entity, source_id, record_id FROM planned_mutations WHERE action = 'update'
