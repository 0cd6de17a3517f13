-- uses: stored_records, planned_mutations
SELECT m.entity, m.source_id, r.record_id, r.record_key, r.in_view,
       CASE WHEN r.record_key = m.record_key THEN 'hidden' ELSE 'mistyped' END AS cause
FROM planned_mutations m
JOIN (SELECT *, regexp_replace(trim(record_key, ' '), '\.0$', '') AS typed FROM stored_records) r
  ON r.entity = m.entity AND ltrim(typed, '0') = ltrim(m.record_key, '0') AND typed <> ''
WHERE m.action = 'create'
