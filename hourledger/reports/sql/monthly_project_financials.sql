-- uses: priced_entries, synced_projects
SELECT project_id, month_start, count(*) AS entries,
       round(sum(cost), 2)::DOUBLE AS total_cost, round(sum(billing), 2)::DOUBLE AS total_billing,
       round(sum(sum(cost)) OVER so_far, 2)::DOUBLE AS running_cost,
       round(sum(sum(billing)) OVER so_far, 2)::DOUBLE AS running_billing
FROM (SELECT *, date_trunc('month', spent_date)::DATE AS month_start FROM priced_entries)
WHERE project_id IN (SELECT id FROM synced_projects)
GROUP BY project_id, month_start
WINDOW so_far AS (PARTITION BY project_id ORDER BY month_start NULLS FIRST)
