-- uses: project_sync, merged_totals
SELECT action, ref, r.project_id, client_record_id,
       CASE WHEN action = 'keep' THEN r.total_cost ELSE t.total_cost END AS total_cost,
       CASE WHEN action = 'keep' THEN r.total_billing ELSE t.total_billing END AS total_billing,
       notes
FROM project_sync r LEFT JOIN merged_totals t ON t.project_id::VARCHAR = r.project_id
