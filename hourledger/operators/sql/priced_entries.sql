-- Every time entry with its hours, cost and billing rounded to 8 decimals; null if not finite.
SELECT *,
       CASE WHEN isfinite(hours) THEN hours END::DECIMAL(38, 8) AS exact_hours,
       CASE WHEN isfinite(hours * cost_rate) THEN hours * cost_rate END::DECIMAL(38, 8) AS cost,
       CASE WHEN isfinite(hours * billable_rate) THEN hours * billable_rate END::DECIMAL(38, 8)
           AS billing
FROM time_entries
