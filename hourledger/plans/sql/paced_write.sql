-- uses: write_batches
SELECT row_number() OVER calls - 1 AS call_no, entity, action, batch_no, batch_size,
       200 * (row_number() OVER calls - 1) AS offset_ms,
       (sum(batch_size) OVER calls)::BIGINT AS records_sent
FROM write_batches
WINDOW calls AS (ORDER BY entity, action DESC, batch_no)
