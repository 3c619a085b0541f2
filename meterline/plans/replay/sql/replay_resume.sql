SELECT * REPLACE ((row_number() OVER (ORDER BY trip_id) - 1) // 50 + 1 AS batch_no)
FROM $replay_history
WHERE trip_id > coalesce((SELECT saved FROM $saved_ids ORDER BY run_id DESC LIMIT 1), 0)
