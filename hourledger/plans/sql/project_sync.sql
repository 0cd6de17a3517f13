-- uses: records_after_sync
SELECT action, CASE WHEN action = 'create' THEN record_key ELSE record_id END AS ref,
       record_id, scan_pos, in_view, record_key AS project_id, client_id, name AS project_name,
       client_record_id, is_active, total_cost, total_billing, notes
FROM records_after_sync
WHERE entity = 'projects'
