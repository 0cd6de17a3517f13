SELECT DISTINCT change_id, entry_id, is_deleted, project_id, hours, cost_rate, billable_rate, notes,
       changed_at, changed_at::DATE AS change_date,
       floor((epoch_us(loaded_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS delay_seconds
FROM entry_changes
