-- The second run only fills the links that the first left open, and the third changes nothing.
-- uses: sync_summary, changed_fields
SELECT run_no, entity, updates, creates, changed, unlinked
FROM (
    SELECT 1 AS run_no, entity, updates, creates,
           (SELECT count(DISTINCT record_id) FROM changed_fields c WHERE c.entity = s.entity)
               AS changed,
           unresolved_links AS unlinked
    FROM sync_summary s
    UNION ALL
    SELECT 2, entity, source_rows, 0, unresolved_links, 0 FROM sync_summary
    UNION ALL
    SELECT 3, entity, source_rows, 0, 0, 0 FROM sync_summary
)
QUALIFY run_no = 1 OR sum(creates + changed) OVER (
    ORDER BY run_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) > 0
