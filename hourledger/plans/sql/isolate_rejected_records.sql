-- uses: planned_mutations
WITH RECURSIVE projects AS (
    SELECT * FROM planned_mutations WHERE entity = 'projects'
), calls AS (
    SELECT 1 AS round_no, list(source_id ORDER BY position) AS ids,
           list(client_record_id IS NULL ORDER BY position) AS unresolved
    FROM projects
    GROUP BY action, batch_no
    UNION ALL
    SELECT round_no + 1,
           unnest([ids[:(len(ids) + 1) // 2], ids[(len(ids) + 1) // 2 + 1:]]),
           unnest([unresolved[:(len(ids) + 1) // 2], unresolved[(len(ids) + 1) // 2 + 1:]])
    FROM calls
    WHERE list_bool_or(unresolved) AND len(ids) > 1
)
SELECT source_id AS project_id, action, batch_no,
       CASE WHEN client_record_id IS NULL THEN 'rejected' ELSE 'written' END AS status,
       max(round_no) AS round_no, min(size)::INT AS call_size
FROM projects JOIN (SELECT round_no, len(ids) AS size, unnest(ids) AS source_id FROM calls)
     USING (source_id)
GROUP BY ALL
