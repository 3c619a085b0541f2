WITH judged AS (SELECT step AS removed_at FROM $judged_rows)
SELECT step::INT AS step,
       ['start', 'null_trip_id', 'duplicate', 'duration', 'distance', 'fare', 'speed', 'too_long',
           'location', 'payment'][step + 1] AS rule_name,
       (SELECT count(*) FROM judged WHERE removed_at = step) AS rows_removed,
       (SELECT count(*) FROM judged WHERE removed_at > step) AS rows_left
FROM range(10) AS steps (step)
