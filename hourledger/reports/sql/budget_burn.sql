-- uses: priced_entries
SELECT p.id AS project_id, p.budget_hours, coalesce(sum(exact_hours), 0)::DOUBLE AS used_hours,
       used_hours / p.budget_hours AS used_share,
       min(spent_date) FILTER (so_far > TRY_CAST(p.budget_hours AS DECIMAL(38, 8)))
           AS first_over_date
FROM src_projects p
LEFT JOIN (
    SELECT *, sum(exact_hours) OVER (PARTITION BY project_id ORDER BY spent_date) AS so_far
    FROM priced_entries
    WHERE exact_hours IS NOT NULL AND spent_date IS NOT NULL
) e ON e.project_id = p.id
WHERE isfinite(p.budget_hours) AND p.budget_hours > 0
GROUP BY p.id, p.budget_hours
