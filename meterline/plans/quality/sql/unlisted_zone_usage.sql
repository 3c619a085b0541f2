WITH trips AS (SELECT * FROM $clean_trips)
SELECT trip_end, locationid, count(*) AS trips, sum(total_amount) AS revenue,
       locationid IN (SELECT locationid FROM taxi_zones) AS in_lookup
FROM (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, total_amount FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, total_amount FROM trips
)
WHERE locationid NOT BETWEEN 1 AND 263
GROUP BY trip_end, locationid
