-- The planned mutations with each project's totals.
-- uses: planned_mutations, project_financials
SELECT m.*, f.total_cost, f.total_billing
FROM planned_mutations m
LEFT JOIN project_financials f ON m.entity = 'projects' AND f.project_id = m.source_id
