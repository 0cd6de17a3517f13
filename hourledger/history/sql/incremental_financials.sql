-- uses: money_to_double, merged_totals
SELECT project_id,
       (SELECT count(*) FROM time_entries e WHERE e.project_id = o.project_id) AS old_entries,
       coalesce(n.entries, 0) AS new_entries, o.total_cost AS old_cost, n.total_cost AS new_cost,
       o.total_billing AS old_billing, n.total_billing AS new_billing,
       old_cost IS DISTINCT FROM new_cost OR old_billing IS DISTINCT FROM new_billing AS moved
FROM money_to_double o FULL JOIN merged_totals n USING (project_id)
