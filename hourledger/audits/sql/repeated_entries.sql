-- uses: priced_entries
SELECT first_entry_id, project_id, spent_date, count(*) AS extra_entries,
       round(sum(cost), 2)::DOUBLE AS extra_cost, round(sum(billing), 2)::DOUBLE AS extra_billing
FROM (
    SELECT *, min(id) OVER (
        PARTITION BY project_id, user_id, task, spent_date, notes,
                     CASE WHEN isfinite(hours) THEN hours END,
                     CASE WHEN isfinite(cost_rate) THEN cost_rate END,
                     CASE WHEN isfinite(billable_rate) THEN billable_rate END
    ) AS first_entry_id
    FROM priced_entries
)
WHERE id <> first_entry_id
GROUP BY ALL
