-- The layout of the tables changes no row.
-- uses: full_sync_rerun
SELECT * FROM full_sync_rerun
