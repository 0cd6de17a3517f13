-- uses: stored_records
SELECT entity, record_key, record_id, scan_pos,
       count(*) OVER (PARTITION BY entity, record_key) AS records
FROM stored_records
WHERE in_view AND record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, record_key
                           ORDER BY scan_pos DESC, record_id DESC) = 1
