SELECT trip_id, count(*) AS counter FROM raw_trips GROUP BY trip_id HAVING count(*) > 1
