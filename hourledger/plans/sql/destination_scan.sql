-- uses: served_records
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY page_no, place) - 1 AS scan_pos,
       page_no, record ->> 'id' AS record_id,
       coalesce(client ->> 'client_id', project ->> 'project_id') AS record_key,
       coalesce(client ->> 'Name', project ->> 'Project Name') AS name,
       CASE WHEN json_type(fields -> 'Is Active?') = 'BOOLEAN'
            THEN (fields ->> 'Is Active?') = 'true' END AS is_active,
       project ->> 'client_id' AS client_id,
       project ->> '$."Client Name"[0]' AS client_record_id,
       TRY_CAST((project -> 'total_cost')::VARCHAR || '' AS DOUBLE) AS total_cost,
       TRY_CAST((project -> 'total_billing')::VARCHAR || '' AS DOUBLE) AS total_billing,
       fields ->> 'Notes' AS notes
FROM (
    SELECT *, record -> 'fields' AS fields,
           CASE WHEN entity = 'clients' THEN fields END AS client,
           CASE WHEN entity = 'projects' THEN fields END AS project
    FROM served_records
    WHERE entity IN ('clients', 'projects')
)
