WITH amounts AS (
    UNPIVOT (SELECT date_trunc('week', pickup_ts)::DATE AS week, trip_distance, fare_amount,
        trip_duration_minutes FROM $timed_trips)
    ON trip_distance, fare_amount, trip_duration_minutes INTO NAME metric VALUE amount
), two_weeks AS (
    SELECT week AS week_start, metric, amount, true AS is_current FROM amounts
    UNION ALL
    SELECT week + 7, metric, amount, false FROM amounts
), shares AS (
    SELECT week_start, metric,
           count(*) FILTER (is_current) OVER whole AS trips,
           count(*) FILTER (NOT is_current) OVER whole AS previous_trips,
           count(*) FILTER (is_current) OVER so_far AS below,
           count(*) FILTER (NOT is_current) OVER so_far AS previous_below
    FROM two_weeks
    WINDOW whole AS (PARTITION BY week_start, metric),
        so_far AS (PARTITION BY week_start, metric ORDER BY amount)
)
SELECT week_start, metric, trips, previous_trips,
       max(abs(below / trips - previous_below / previous_trips)) AS max_share_gap
FROM shares
WHERE trips > 0 AND previous_trips > 0
GROUP BY ALL
