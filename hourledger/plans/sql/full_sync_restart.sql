-- uses: priced_mutations, last_record_per_key
SELECT entity, source_id,
       CASE WHEN action = 'update' THEN 'before'
            WHEN entity = 'clients' THEN 'stopped_run'
            WHEN batch_no < (max(batch_no) OVER (PARTITION BY entity, action) + 1) // 2
                THEN 'stopped_run'
            ELSE 'restart' END AS created_in,
       coalesce(k.records, 1) AS visible_records, name, client_id AS linked_client_key,
       total_cost, total_billing
FROM priced_mutations LEFT JOIN last_record_per_key k USING (entity, record_key)
