-- uses: project_financials
SELECT project_id, client_id, project_name,
       (SELECT count(*) FROM time_entries e WHERE e.project_id = f.project_id) AS entries,
       total_cost, total_billing
FROM project_financials f
