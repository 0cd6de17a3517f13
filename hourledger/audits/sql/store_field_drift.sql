-- uses: served_records
WITH scanned AS (
    SELECT entity, record -> 'fields' AS fields,
           row_number() OVER (PARTITION BY entity ORDER BY page_no, place) - 1 AS scan_pos
    FROM served_records
    WHERE entity IN ('clients', 'projects')
), found AS (
    SELECT entity, member.key AS field_name,
           CASE member.type WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BIGINT' THEN 'number'
                            WHEN 'UBIGINT' THEN 'number'
                            WHEN 'DOUBLE' THEN 'number'
                            ELSE lower(member.type) END AS found_type,
           count(*) AS records, min(scan_pos) AS first_scan_pos
    FROM scanned, json_each(fields) member
    WHERE json_type(fields) = 'OBJECT'
    GROUP BY ALL
), mapped(entity, field_name, expected_type) AS (
    VALUES ('clients', 'client_id', 'string'), ('clients', 'Name', 'string'),
           ('clients', 'Is Active?', 'boolean'), ('projects', 'project_id', 'string'),
           ('projects', 'Project Name', 'string'), ('projects', 'client_id', 'string'),
           ('projects', 'Client Name', 'array'), ('projects', 'Is Active?', 'boolean'),
           ('projects', 'total_cost', 'number'), ('projects', 'total_billing', 'number')
)
SELECT entity, field_name, coalesce(found.found_type, 'absent') AS found_type, expected_type,
       CASE WHEN found.found_type IS NULL THEN 'missing'
            WHEN expected_type IS NULL THEN 'unmapped'
            WHEN found.found_type IN (expected_type, 'null') THEN 'ok'
            ELSE 'retyped' END AS status,
       coalesce(records, 0) AS records, first_scan_pos
FROM found FULL JOIN mapped USING (entity, field_name)
