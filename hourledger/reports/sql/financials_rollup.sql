-- uses: priced_entries, synced_projects
SELECT ['client_year', 'client', 'year', 'all'][grouping(client_id, work_year) + 1] AS grain,
       client_id, work_year, count(*) AS entries, count(DISTINCT project_id) AS projects,
       round(sum(exact_hours), 2)::DOUBLE AS total_hours, round(sum(cost), 2)::DOUBLE AS total_cost,
       round(sum(billing), 2)::DOUBLE AS total_billing
FROM (SELECT *, year(spent_date)::INT AS work_year FROM priced_entries) e
JOIN synced_projects p ON p.id = e.project_id
GROUP BY CUBE (client_id, work_year)
HAVING count(*) > 0
