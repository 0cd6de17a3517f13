-- uses: stored_records, last_record_per_key
SELECT entity, count(record_id) AS records, count(*) FILTER (NOT in_view) AS hidden,
       count(*) FILTER (in_view AND record_key IS NULL) AS keyless,
       first(record_id ORDER BY scan_pos, record_id) FILTER (in_view AND record_key IS NULL)
           AS first_keyless_record,
       (SELECT count(*) FROM last_record_per_key k WHERE k.entity = e.entity AND k.records > 1)
           AS repeated_keys,
       count(record_key) FILTER (
           in_view AND TRY_CAST(record_key AS BIGINT)::VARCHAR IS DISTINCT FROM record_key
       ) AS unusable_keys,
       keyless = 0 AS may_run
FROM (VALUES ('clients'), ('projects')) e(entity) LEFT JOIN stored_records USING (entity)
GROUP BY entity
