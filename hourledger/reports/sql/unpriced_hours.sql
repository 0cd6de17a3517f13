-- uses: priced_entries
SELECT project_id, count(*) AS entries, count(*) FILTER (uncosted) AS uncosted_entries,
       count(*) FILTER (unbilled) AS unbilled_entries,
       round(sum(exact_hours), 2)::DOUBLE AS total_hours,
       round(coalesce(sum(exact_hours) FILTER (uncosted), 0), 2)::DOUBLE AS uncosted_hours,
       round(coalesce(sum(exact_hours) FILTER (unbilled), 0), 2)::DOUBLE AS unbilled_hours
FROM (
    SELECT *, isfinite(cost_rate) IS NOT TRUE AS uncosted,
           billable AND isfinite(billable_rate) IS NOT TRUE AS unbilled
    FROM priced_entries
    WHERE project_id IS NOT NULL AND exact_hours IS NOT NULL
)
GROUP BY project_id
HAVING bool_or(uncosted OR unbilled)
