-- Every fetch, with its body as JSON in `page` if it is readable.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN body::JSON END
       END AS page
FROM dest_pages
