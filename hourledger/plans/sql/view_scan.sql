-- uses: stored_records
SELECT * EXCLUDE (in_view) FROM stored_records WHERE in_view
