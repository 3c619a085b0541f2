SELECT previous + 1 AS gap_start, trip_id - 1 AS gap_end, trip_id - previous - 1 AS missing_ids
FROM (SELECT trip_id, lag(trip_id) OVER (ORDER BY trip_id) AS previous FROM raw_trips)
WHERE trip_id - previous > 1
