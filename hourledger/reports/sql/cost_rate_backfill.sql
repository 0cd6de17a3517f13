SELECT e.id AS entry_id, e.project_id, donor.id AS donor_entry_id, donor.cost_rate AS filled_rate,
       CASE WHEN isfinite(e.hours * donor.cost_rate) THEN e.hours * donor.cost_rate END
           AS added_cost
FROM (SELECT * FROM time_entries WHERE isfinite(cost_rate) IS NOT TRUE) e
LEFT JOIN (SELECT * FROM time_entries WHERE isfinite(cost_rate)) donor
       ON donor.user_id = e.user_id AND donor.spent_date <= e.spent_date
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY donor.spent_date DESC, donor.id DESC) = 1
