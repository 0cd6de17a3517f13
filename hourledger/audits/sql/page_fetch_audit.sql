-- uses: judged_fetches, used_fetches, served_records
SELECT p.entity, p.page_no, p.fetches, p.unreadable, u.fetch_id AS used_fetch_id,
       coalesce(json_array_length(u.page, '$.records'), 0)::BIGINT AS records,
       coalesce(r.repeated, 0) AS repeated_records,
       CASE WHEN u.fetch_id IS NULL THEN 'lost'
            WHEN (u.page ->> 'offset') IS NULL THEN 'last'
            WHEN EXISTS (SELECT 1 FROM used_fetches n
                         WHERE n.entity = p.entity AND n.page_token = (u.page ->> 'offset'))
                THEN 'continued'
            ELSE 'broken' END AS status
FROM (
    SELECT entity, page_no, count(*) AS fetches, count(*) - count(page) AS unreadable
    FROM judged_fetches
    GROUP BY ALL
) p
LEFT JOIN used_fetches u USING (entity, page_no)
LEFT JOIN (
    SELECT entity, page_no, count(*) AS repeated
    FROM served_records s
    WHERE EXISTS (SELECT 1 FROM served_records earlier
                  WHERE earlier.entity = s.entity AND earlier.page_no < s.page_no
                    AND (earlier.record ->> 'id') = (s.record ->> 'id'))
    GROUP BY ALL
) r USING (entity, page_no)
