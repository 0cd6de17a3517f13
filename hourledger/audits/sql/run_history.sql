-- uses: logged_calls, sent_keys
WITH creates AS (
    SELECT * FROM sent_keys WHERE written AND write_kind = 'create'
), again AS (
    SELECT run_id, entity, write_kind, count(DISTINCT record_key) AS recreated
    FROM creates c
    WHERE EXISTS (SELECT 1 FROM creates earlier
                  WHERE earlier.entity = c.entity AND earlier.record_key = c.record_key
                    AND earlier.call_no < c.call_no)
    GROUP BY ALL
)
SELECT run_id, entity, write_kind, count(*) AS calls, count(*) FILTER (NOT written) AS failed_calls,
       sum(len(record_keys))::BIGINT AS records_sent,
       coalesce(sum(len(record_keys)) FILTER (written), 0)::BIGINT AS records_written,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       avg(latency_ms) AS mean_latency_ms, coalesce(max(recreated), 0) AS recreated
FROM logged_calls LEFT JOIN again USING (run_id, entity, write_kind)
GROUP BY ALL
