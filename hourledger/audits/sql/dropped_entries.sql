-- uses: priced_entries
SELECT CASE WHEN e.project_id IS NULL THEN 'no_project'
            WHEN p.id IS NULL THEN 'unknown_project'
            WHEN p.client_id IS NULL THEN 'no_client'
            WHEN c.id IS NULL THEN 'unknown_client'
            ELSE 'synced' END AS fate,
       count(*) AS entries, count(DISTINCT e.project_id) AS projects,
       round(sum(exact_hours), 2)::DOUBLE AS total_hours, round(sum(cost), 2)::DOUBLE AS total_cost,
       round(sum(billing), 2)::DOUBLE AS total_billing
FROM priced_entries e
LEFT JOIN src_projects p ON p.id = e.project_id
LEFT JOIN src_clients c ON c.id = p.client_id
GROUP BY fate
