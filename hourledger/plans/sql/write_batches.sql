-- uses: planned_mutations
SELECT entity, action, batch_no, count(*)::INT AS batch_size,
       string_agg(record_key, ',' ORDER BY position) AS record_keys
FROM planned_mutations
GROUP BY ALL
