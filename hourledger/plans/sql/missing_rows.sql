-- uses: planned_mutations, key_pairs
SELECT entity, source_id, name FROM planned_mutations ANTI JOIN key_pairs USING (entity, record_key)
