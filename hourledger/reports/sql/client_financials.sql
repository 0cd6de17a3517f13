-- uses: project_financials
SELECT client_id, client_name, projects, active_projects, cost::DOUBLE AS total_cost,
       billing::DOUBLE AS total_billing, coalesce(billing - cost, billing, -cost)::DOUBLE AS margin,
       CASE WHEN billing IS NOT NULL THEN rank() OVER (ORDER BY billing DESC NULLS LAST) END
           AS billing_rank
FROM (
    SELECT c.id AS client_id, c.name AS client_name, count(f.project_id) AS projects,
           count(*) FILTER (f.is_active) AS active_projects,
           sum(f.total_cost::DECIMAL(30, 2)) AS cost,
           sum(f.total_billing::DECIMAL(30, 2)) AS billing
    FROM src_clients c LEFT JOIN project_financials f ON f.client_id = c.id
    GROUP BY ALL
)
