-- uses: priced_entries, synced_projects
SELECT p.client_id, e.created_at::DATE AS booked_date, count(*) AS entries,
       round(sum(exact_hours), 2)::DOUBLE AS total_hours, round(sum(cost), 2)::DOUBLE AS total_cost,
       round(sum(billing), 2)::DOUBLE AS total_billing
FROM priced_entries e JOIN synced_projects p ON p.id = e.project_id
WHERE e.created_at IS NOT NULL
GROUP BY ALL
