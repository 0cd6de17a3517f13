-- uses: records_after_sync
SELECT action, CASE WHEN action = 'create' THEN record_key ELSE record_id END AS ref,
       record_id, scan_pos, in_view, record_key AS client_id, name, is_active, notes
FROM records_after_sync
WHERE entity = 'clients'
