-- uses: view_scan
SELECT entity, record_key, record_id, scan_pos FROM view_scan WHERE record_key IS NOT NULL
