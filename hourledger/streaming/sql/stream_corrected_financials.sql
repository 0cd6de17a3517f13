-- uses: merged_totals
SELECT * FROM merged_totals
