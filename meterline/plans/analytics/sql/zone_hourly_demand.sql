WITH trips AS (SELECT * FROM $timed_trips)
SELECT locationid, hour_start, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_inflow
FROM (
    SELECT pulocationid AS locationid, date_trunc('hour', pickup_ts) AS hour_start,
           true AS is_pickup FROM trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', dropoff_ts), false FROM trips
)
GROUP BY locationid, hour_start
