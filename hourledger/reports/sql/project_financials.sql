-- Joins first and sums afterwards, where the job sums first.
-- uses: priced_entries
SELECT p.id AS project_id, p.name AS project_name, p.is_active, p.client_id, c.name AS client_name,
       p.created_at, round(sum(e.cost), 2)::DOUBLE AS total_cost,
       round(sum(e.billing), 2)::DOUBLE AS total_billing,
       row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id) AS position
FROM src_projects p
JOIN src_clients c ON c.id = p.client_id
LEFT JOIN priced_entries e ON e.project_id = p.id
GROUP BY p.id, p.name, p.is_active, p.client_id, c.name, p.created_at
