-- The last readable fetch of each page.
-- uses: judged_fetches
SELECT * FROM judged_fetches
WHERE page IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, page_no ORDER BY fetch_id DESC) = 1
