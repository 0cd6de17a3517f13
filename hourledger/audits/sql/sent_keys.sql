-- Each non-null key of each call, once, with the call's place in time.
-- uses: logged_calls
SELECT * EXCLUDE (record_keys), unnest(list_distinct(record_keys)) AS record_key
FROM (SELECT *, row_number() OVER (ORDER BY sent_at, call_id) AS call_no FROM logged_calls)
