-- uses: priced_entries
SELECT project_id, round(sum(cost), 2)::DOUBLE AS total_cost,
       round(sum(billing), 2)::DOUBLE AS total_billing
FROM priced_entries
WHERE project_id IS NOT NULL
GROUP BY ALL
