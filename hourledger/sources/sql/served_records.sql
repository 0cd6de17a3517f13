-- The JSON records of the used fetches, with their place on the page.
-- uses: used_fetches
SELECT entity, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
FROM (SELECT entity, page_no, json_extract(page, '$.records[*]') AS records FROM used_fetches)
