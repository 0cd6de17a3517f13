-- The records of both destination tables after one run.
-- uses: stored_records, priced_mutations
SELECT 'keep' AS action, r.*
FROM stored_records r ANTI JOIN priced_mutations m USING (entity, record_id)
UNION ALL BY NAME
SELECT m.* EXCLUDE (source_id, position, batch_no), r.scan_pos, r.in_view, r.notes
FROM stored_records r JOIN priced_mutations m ON m.entity = r.entity AND m.record_id = r.record_id
UNION ALL BY NAME
SELECT * EXCLUDE (source_id, position, batch_no, record_id), TRUE AS in_view,
       'rec' || left(sha256(concat_ws(':', entity, record_key, scan_pos)), 28) AS record_id
FROM (
    SELECT m.*,
           position + (SELECT coalesce(max(scan_pos), -1) FROM stored_records r
                       WHERE r.entity = m.entity) AS scan_pos
    FROM priced_mutations m
    WHERE action = 'create'
)
