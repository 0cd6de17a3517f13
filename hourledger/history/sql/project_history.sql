WITH states AS (
    SELECT id AS project_id, FALSE AS is_deleted, name, is_active, client_id FROM src_projects
    UNION BY NAME
    SELECT project_id, is_deleted, name, is_active, client_id, change_id, changed_at
    FROM project_changes WHERE NOT is_deleted
    UNION BY NAME
    SELECT project_id, is_deleted, change_id, changed_at FROM project_changes WHERE is_deleted
), versions AS (
    SELECT * FROM states
    WINDOW in_turn AS (PARTITION BY project_id ORDER BY change_id NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_turn
         OR name IS DISTINCT FROM lag(name) OVER in_turn
         OR is_active IS DISTINCT FROM lag(is_active) OVER in_turn
         OR client_id IS DISTINCT FROM lag(client_id) OVER in_turn
)
SELECT project_id, (row_number() OVER in_turn)::INT AS version_no, is_deleted, name, is_active,
       client_id, changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to,
       lead(project_id) OVER in_turn IS NULL AS is_current
FROM versions
WINDOW in_turn AS (PARTITION BY project_id ORDER BY change_id NULLS FIRST)
