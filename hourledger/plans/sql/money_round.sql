-- uses: priced_entries
SELECT project_id, (round(sum(cost), 2) * 100)::BIGINT AS cost_cents,
       (round(sum(billing), 2) * 100)::BIGINT AS billing_cents
FROM priced_entries
WHERE project_id IS NOT NULL
GROUP BY ALL
