SELECT pickup_ts::DATE AS pickup_date, count(*) AS row_count,
       count(DISTINCT trip_id) AS distinct_trips,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM raw_trips
GROUP BY ALL
