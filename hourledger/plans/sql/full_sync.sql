-- uses: records_after_sync
SELECT entity, action, CASE WHEN action = 'create' THEN record_key ELSE record_id END AS ref,
       record_id, record_key, in_view, name, is_active, client_id, client_record_id, total_cost,
       total_billing, notes
FROM records_after_sync
