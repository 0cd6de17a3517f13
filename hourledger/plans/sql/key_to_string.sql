-- uses: planned_mutations
SELECT entity, source_id, record_key FROM planned_mutations
