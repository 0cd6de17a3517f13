WITH fates AS (
    SELECT record_id, first_value(record_id) OVER newest_first AS survivor_id,
           first_value(notes IGNORE NULLS) OVER newest_first AS notes
    FROM dest_clients
    WINDOW newest_first AS (
        PARTITION BY client_id, CASE WHEN NOT in_view OR client_id IS NULL THEN record_id END
        ORDER BY scan_pos DESC, record_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
), links AS (
    SELECT f.record_id AS old_target, f.survivor_id AS new_target
    FROM dest_projects p JOIN fates f ON f.record_id = p.client_record_id
)
SELECT record_id, survivor_id, record_id = survivor_id AS kept,
       CASE WHEN record_id = survivor_id THEN notes END AS notes,
       (SELECT count(*) FROM links WHERE old_target = record_id) AS links_before,
       (SELECT count(*) FROM links WHERE new_target = record_id) AS links_after
FROM fates
