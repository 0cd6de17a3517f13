-- uses: sent_keys, planned_mutations
SELECT f.*, coalesce(m.action, 'drop') AS next_action, m.record_id
FROM (
    SELECT entity, record_key, last(call_id ORDER BY call_no) AS last_call_id,
           last(http_status ORDER BY call_no) AS last_status,
           count(*) FILTER (NOT written_later) AS failures,
           max(sent_at) FILTER (written) AS last_written_at
    FROM (
        SELECT *, bool_or(written) OVER (PARTITION BY entity, record_key ORDER BY call_no DESC)
                      AS written_later
        FROM sent_keys
    )
    GROUP BY ALL
) f
LEFT JOIN planned_mutations m USING (entity, record_key)
WHERE last_status IS DISTINCT FROM 200
