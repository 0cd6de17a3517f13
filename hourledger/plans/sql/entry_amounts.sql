SELECT id AS entry_id, project_id, hours,
       CASE WHEN isfinite(hours * cost_rate) THEN hours * cost_rate END AS cost,
       CASE WHEN isfinite(hours * billable_rate) THEN hours * billable_rate END AS billing
FROM time_entries
