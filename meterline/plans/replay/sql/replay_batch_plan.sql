SELECT (trip_id + 49) // 50 AS batch_no, count(*) AS records,
       min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup,
       (SELECT count(*) FROM trip_history) - max(trip_id) AS remaining
FROM $numbered_history
GROUP BY batch_no
