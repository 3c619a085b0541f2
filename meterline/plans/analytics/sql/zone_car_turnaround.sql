WITH trips AS (
    SELECT * FROM $timed_trips
), idle AS (
    SELECT pickup.pulocationid AS locationid,
           (epoch_us(pickup.pickup_ts) - epoch_us(dropoff.dropoff_ts)) / 60e6 AS minutes
    FROM trips AS pickup ASOF LEFT JOIN trips AS dropoff
        ON pickup.pulocationid = dropoff.dolocationid AND pickup.pickup_ts >= dropoff.dropoff_ts
)
SELECT locationid, count(*) AS pickups,
       count(*) FILTER (minutes <= 5) AS within_5_minutes,
       count(*) FILTER (minutes <= 15) AS within_15_minutes,
       count(*) FILTER (minutes <= 60) AS within_60_minutes
FROM idle
GROUP BY locationid
