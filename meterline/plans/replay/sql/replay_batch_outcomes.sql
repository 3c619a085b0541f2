SELECT run_id, batch_no, count(*) AS sent,
       count(*) FILTER (is_confirmed) AS confirmed, count(*) FILTER (NOT is_confirmed) AS failed,
       min(trip_id) AS first_id, max(trip_id) AS last_id,
       max(trip_id) FILTER (is_confirmed) AS progress_id,
       max(trip_id) FILTER (is_confirmed AND coalesce(trip_id < lowest_failed, true)) AS safe_id,
       confirmed = 0 AS aborted
FROM (
    SELECT *,
           min(trip_id) FILTER (NOT is_confirmed) OVER (PARTITION BY run_id, batch_no)
               AS lowest_failed
    FROM $distinct_sends
)
GROUP BY run_id, batch_no
