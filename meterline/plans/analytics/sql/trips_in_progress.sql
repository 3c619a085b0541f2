WITH trips AS (
    SELECT pickup_ts, dropoff_ts FROM $timed_trips
), instants AS (
    SELECT pickup_ts AS instant FROM trips UNION SELECT dropoff_ts::DATE::TIMESTAMP FROM trips
)
SELECT instant::DATE AS service_date, count(*) AS peak_trips, instant AS peak_at
FROM instants JOIN trips ON pickup_ts <= instant AND instant < dropoff_ts
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY count(*) DESC, instant) = 1
