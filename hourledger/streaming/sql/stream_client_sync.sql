-- uses: client_sync
SELECT * EXCLUDE (record_id, scan_pos) FROM client_sync
