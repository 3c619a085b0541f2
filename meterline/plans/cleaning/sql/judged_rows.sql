-- Every raw row, unrepaired, with the step (1 to 9) and name of the rule that removes it; step 10
-- keeps it.
WITH ranked AS (
    SELECT *, trip_id IS NOT NULL AND row_number() OVER (
        PARTITION BY trip_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset, ingestion_time
    ) = 1 AS is_first
    FROM $raw_values
), timed AS (
    SELECT *,
           bool_or(is_first AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL) OVER ()
               AS has_times,
           epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts))
               AS seconds
    FROM ranked
), measured AS (
    SELECT *,
           if(has_times, abs(seconds) / 60, 10) AS minutes,
           if(has_times, trip_distance / nullif(minutes, 0) * 60, 15) AS mph
    FROM timed
), tested AS (
    SELECT *, CASE
        WHEN trip_id IS NULL THEN 1
        WHEN NOT is_first THEN 2
        WHEN (minutes > 0) IS NOT TRUE THEN 3
        WHEN (trip_distance > 0) IS NOT TRUE THEN 4
        WHEN (abs(fare_amount) > 0) IS NOT TRUE THEN 5
        WHEN mph > 150 THEN 6
        WHEN minutes > 1440 THEN 7
        WHEN (pulocationid BETWEEN 1 AND 999 AND dolocationid BETWEEN 1 AND 999) IS NOT TRUE THEN 8
    END AS early_step
    FROM measured
), finished AS (
    SELECT *, coalesce(early_step, if(
        payment_type IS NULL AND bool_or(early_step IS NULL AND payment_type IS NOT NULL) OVER (),
        9, 10
    )) AS step
    FROM tested
)
SELECT *, ['null_trip_id', 'duplicate', 'duration', 'distance', 'fare', 'speed', 'too_long',
           'location', 'payment'][step] AS rule_name
FROM finished
