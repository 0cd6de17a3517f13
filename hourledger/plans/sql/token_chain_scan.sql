-- uses: replied_pages
WITH RECURSIVE pages AS (
    SELECT * EXCLUDE (page), page ->> 'offset' AS next_token,
           coalesce(json_array_length(page, '$.records'), 0)::BIGINT AS records
    FROM replied_pages
), walk AS (
    SELECT DISTINCT entity, stretch_no, NULL::VARCHAR AS page_token, []::VARCHAR[] AS tokens
    FROM pages
    UNION ALL
    SELECT w.entity, w.stretch_no, p.next_token, list_append(w.tokens, p.next_token)
    FROM walk w
    JOIN pages p ON p.entity = w.entity AND p.stretch_no = w.stretch_no
                AND p.page_token IS NOT DISTINCT FROM w.page_token
    WHERE p.next_token IS NOT NULL AND NOT list_contains(w.tokens, p.next_token)
), judged AS (
    SELECT coalesce(w.entity, p.entity) AS entity,
           coalesce(w.stretch_no, p.stretch_no) AS stretch_no,
           coalesce(w.page_token, p.page_token) AS page_token, used_fetch_id,
           CASE WHEN tokens IS NULL THEN 'abandoned'
                WHEN used_fetch_id IS NULL THEN 'lost'
                WHEN next_token IS NULL THEN 'last'
                WHEN list_contains(tokens, next_token) THEN 'cycle'
                ELSE 'continued' END AS status,
           coalesce(records, 0) AS records, len(tokens) AS step
    FROM walk w
    FULL JOIN pages p ON p.entity = w.entity AND p.stretch_no = w.stretch_no
                     AND p.page_token IS NOT DISTINCT FROM w.page_token
)
SELECT entity, stretch_no, page_token, used_fetch_id, status,
       CASE WHEN step IS NOT NULL THEN row_number() OVER reached - 1 END AS page_pos, records,
       CASE WHEN step IS NOT NULL THEN sum(records) OVER reached - records END::BIGINT
           AS first_scan_pos
FROM judged
WINDOW reached AS (PARTITION BY entity, step IS NULL ORDER BY stretch_no, step)
