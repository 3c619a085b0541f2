WITH RECURSIVE trips AS (
    SELECT * FROM $timed_trips
), links AS (
    SELECT a.trip_id AS a, b.trip_id AS b
    FROM trips a JOIN trips b
        USING (vendorid, pulocationid, dolocationid, trip_distance, fare_amount)
    WHERE a.trip_id != b.trip_id
      AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 60000000
      AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 60000000
), reached (trip_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT trip_id, b FROM reached JOIN links ON a = other
)
SELECT trip_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY trip_id
