-- uses: priced_entries
SELECT month_start, months_late, count(*) AS entries,
       round(sum(cost), 2)::DOUBLE AS added_cost, round(sum(billing), 2)::DOUBLE AS added_billing,
       round(sum(sum(cost)) OVER so_far, 2)::DOUBLE AS restated_cost,
       round(sum(sum(billing)) OVER so_far, 2)::DOUBLE AS restated_billing
FROM (
    SELECT cost, billing, date_trunc('month', spent_date)::DATE AS month_start,
           greatest(date_diff('month', spent_date, created_at::DATE), 0)::INT AS months_late
    FROM priced_entries
    WHERE spent_date IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY month_start, months_late
WINDOW so_far AS (PARTITION BY month_start ORDER BY months_late)
