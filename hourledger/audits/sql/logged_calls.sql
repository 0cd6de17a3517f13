-- The write log without its copies.
SELECT DISTINCT *, http_status IS NOT DISTINCT FROM 200 AS written FROM write_calls
