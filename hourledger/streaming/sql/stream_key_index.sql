-- uses: destination_scan
SELECT entity, record_key, arg_max(record_id, scan_pos) AS record_id, max(page_no) AS page_no,
       count(*) AS occurrences
FROM destination_scan
WHERE record_key IS NOT NULL AND record_id IS NOT NULL
GROUP BY ALL
