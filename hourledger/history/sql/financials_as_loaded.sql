-- Rebuilds the whole table of entries for every load day, and for the time before the first.
WITH days AS (
    SELECT loaded_at::DATE AS load_date FROM entry_changes UNION SELECT DATE '0001-01-01'
), versions AS (
    SELECT id AS entry_id, FALSE AS is_deleted, project_id, hours, cost_rate, billable_rate,
           DATE '0001-01-01' AS landed
    FROM time_entries
    UNION ALL BY NAME
    SELECT entry_id, is_deleted, project_id, hours, cost_rate, billable_rate, change_id,
           loaded_at::DATE AS landed
    FROM entry_changes
), entries_by_day AS (
    SELECT * FROM days JOIN versions ON landed <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, entry_id
                               ORDER BY change_id DESC NULLS LAST) = 1 AND NOT is_deleted
), totals AS (
    SELECT project_id, load_date, count(entry_id) AS entries,
           round(sum(TRY_CAST(hours * cost_rate AS DECIMAL(38, 8))), 2)::DOUBLE AS total_cost,
           round(sum(TRY_CAST(hours * billable_rate AS DECIMAL(38, 8))), 2)::DOUBLE AS total_billing
    FROM (
        SELECT project_id, unnest((SELECT list(load_date) FROM days)) AS load_date
        FROM (SELECT DISTINCT project_id FROM versions WHERE project_id IS NOT NULL)
    )
    LEFT JOIN entries_by_day USING (project_id, load_date)
    GROUP BY ALL
)
SELECT * FROM totals
WINDOW in_turn AS (PARTITION BY project_id ORDER BY load_date)
QUALIFY load_date > DATE '0001-01-01' AND (
    entries <> lag(entries) OVER in_turn
    OR total_cost IS DISTINCT FROM lag(total_cost) OVER in_turn
    OR total_billing IS DISTINCT FROM lag(total_billing) OVER in_turn
)
