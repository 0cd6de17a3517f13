-- uses: project_upsert
SELECT u.client_id, count(*) AS projects, count(*) FILTER (action = 'create') AS unsynced,
       count(r.record_id) FILTER (
           r.total_cost IS DISTINCT FROM u.total_cost
           OR r.total_billing IS DISTINCT FROM u.total_billing
       ) AS stale,
       sum(u.total_cost::DECIMAL(30, 2))::DOUBLE AS due_cost,
       sum(u.total_billing::DECIMAL(30, 2))::DOUBLE AS due_billing,
       round(sum(TRY_CAST(r.total_cost AS DECIMAL(38, 8))), 2)::DOUBLE AS stored_cost,
       round(sum(TRY_CAST(r.total_billing AS DECIMAL(38, 8))), 2)::DOUBLE AS stored_billing
FROM project_upsert u LEFT JOIN dest_projects r ON r.record_id = u.record_id
GROUP BY u.client_id
