-- uses: view_scan, destination_scan
SELECT entity, record_id,
       CASE WHEN o.scan_pos IS NULL THEN 'appeared'
            WHEN n.scan_pos IS NULL THEN 'vanished' ELSE 'edited' END AS drift,
       CASE WHEN drift = 'edited' THEN concat_ws(',',
           CASE WHEN o.client_id IS DISTINCT FROM n.client_id THEN 'client_id' END,
           CASE WHEN o.client_record_id IS DISTINCT FROM n.client_record_id
                THEN 'client_record_id' END,
           CASE WHEN o.is_active IS DISTINCT FROM n.is_active THEN 'is_active' END,
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
           CASE WHEN o.notes IS DISTINCT FROM n.notes THEN 'notes' END,
           CASE WHEN o.record_key IS DISTINCT FROM n.record_key THEN 'record_key' END,
           CASE WHEN o.total_billing IS DISTINCT FROM n.total_billing THEN 'total_billing' END,
           CASE WHEN o.total_cost IS DISTINCT FROM n.total_cost THEN 'total_cost' END
       ) END AS edited_fields,
       o.record_key AS old_key, n.record_key AS new_key
FROM view_scan o
FULL JOIN (
    SELECT * FROM destination_scan
    WHERE record_id IS NOT NULL
    QUALIFY scan_pos = max(scan_pos) OVER (PARTITION BY entity, record_id)
) n USING (entity, record_id)
WHERE edited_fields IS DISTINCT FROM ''
