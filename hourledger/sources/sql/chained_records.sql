-- The JSON records of the pages that a walk reaches, with their place on the page.
-- uses: replied_pages, token_chain_scan
SELECT entity, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
FROM (
    SELECT p.entity, s.page_pos AS page_no, json_extract(p.page, '$.records[*]') AS records
    FROM replied_pages p JOIN token_chain_scan s USING (used_fetch_id)
    WHERE s.status != 'abandoned'
)
