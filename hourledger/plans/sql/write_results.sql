-- Without the new ids and error texts, which are the store's to choose.
-- uses: planned_mutations
SELECT entity, record_key, action, batch_no,
       CASE WHEN bool_or(entity = 'projects' AND client_record_id IS NULL)
                 OVER (PARTITION BY entity, action, batch_no)
            THEN 'failed' ELSE 'written' END AS status,
       record_id AS target_record_id
FROM planned_mutations
