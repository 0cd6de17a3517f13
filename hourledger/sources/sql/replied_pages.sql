-- Every page of the replies, with the id and the JSON body of its last readable fetch.
SELECT entity, stretch_no, page_token, max(fetch_id) FILTER (page IS NOT NULL) AS used_fetch_id,
       arg_max(page, fetch_id) FILTER (page IS NOT NULL) AS page
FROM (
    SELECT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN body::JSON END
           END AS page
    FROM store_replies
    WHERE entity IN ('clients', 'projects')
)
GROUP BY ALL
