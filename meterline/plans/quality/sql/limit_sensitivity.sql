WITH accepted AS (
    SELECT * FROM $judged_rows
    WHERE step > 5 AND has_times AND payment_type IS NOT NULL
      AND pulocationid BETWEEN 1 AND 999 AND dolocationid BETWEEN 1 AND 999
), limits AS (
    SELECT max_speed_mph, unnest([120, 360, 720, 1440, 2880]) AS max_minutes
    FROM (SELECT unnest([60, 80, 100, 150, 200]) AS max_speed_mph)
)
SELECT max_speed_mph, max_minutes, count(trip_id) AS trips,
       coalesce(sum(total_amount), 0) AS revenue
FROM limits LEFT JOIN $repaired_rows
    ON avg_speed_mph <= max_speed_mph AND trip_duration_minutes <= max_minutes
GROUP BY max_speed_mph, max_minutes
