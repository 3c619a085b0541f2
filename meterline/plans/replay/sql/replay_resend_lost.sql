WITH sends AS (
    SELECT * FROM $distinct_sends
), lost AS (
    SELECT trip_id, count(*) AS failed_attempts FROM sends
    WHERE trip_id < (SELECT max(trip_id) FROM sends WHERE is_confirmed)
    GROUP BY trip_id HAVING NOT bool_or(is_confirmed)
)
SELECT trip_id, source_file, source_row, failed_attempts, msg_key, msg_value
FROM lost JOIN $replay_history USING (trip_id)
