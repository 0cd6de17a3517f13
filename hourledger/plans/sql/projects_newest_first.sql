-- uses: project_financials
SELECT project_id, created_at, position FROM project_financials
