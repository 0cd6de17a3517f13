-- A full recount of the entries after the feed.
-- uses: entry_changes_merge
SELECT project_id, count(*) AS entries,
       round(sum(TRY_CAST(hours * cost_rate AS DECIMAL(38, 8))), 2)::DOUBLE AS total_cost,
       round(sum(TRY_CAST(hours * billable_rate AS DECIMAL(38, 8))), 2)::DOUBLE AS total_billing
FROM entry_changes_merge
WHERE project_id IS NOT NULL
GROUP BY ALL
