-- The transitive closure over all joined pairs of records.
WITH RECURSIVE cleaned AS (
    SELECT record_id, scan_pos,
           nullif(ltrim(regexp_extract(client_id, '^ *([0-9]+)(\.0)? *$', 1), '0'), '') AS key,
           nullif(regexp_replace(
               trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    ' '),
               ' +', ' ', 'g'), '') AS name
    FROM dest_clients
), joined AS (
    SELECT a.record_id AS a, b.record_id AS b FROM cleaned a JOIN cleaned b USING (key)
    UNION
    SELECT a.record_id, b.record_id FROM cleaned a JOIN cleaned b USING (name)
), reached AS (
    SELECT record_id, record_id AS member FROM cleaned
    UNION
    SELECT record_id, b FROM reached JOIN joined ON a = member
)
SELECT r.record_id, last(member ORDER BY scan_pos, member) AS cluster_id, count(*) AS cluster_size,
       count(DISTINCT key) AS distinct_keys
FROM reached r JOIN cleaned c ON c.record_id = r.member
GROUP BY r.record_id
