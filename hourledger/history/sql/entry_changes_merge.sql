SELECT *, NULL::BIGINT AS last_change_id
FROM time_entries
WHERE id NOT IN (SELECT entry_id FROM entry_changes)
UNION ALL BY NAME
SELECT entry_id AS id, change_id AS last_change_id,
       * EXCLUDE (change_id, entry_id, is_deleted, changed_at, loaded_at)
FROM entry_changes
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1 AND NOT is_deleted
