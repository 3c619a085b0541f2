WITH days AS (
    SELECT pulocationid, pickup_ts::DATE AS pickup_date, count(*) AS trips
    FROM $timed_trips GROUP BY ALL
)
SELECT today.*,
       coalesce(sum(earlier.trips) FILTER (earlier.pickup_date = today.pickup_date - 7), 0)::BIGINT
           AS week_ago_trips,
       coalesce(sum(earlier.trips), 0)::BIGINT AS prior_week_trips,
       today.trips >= 10 AND 7 * today.trips > 3 * prior_week_trips AS is_surge
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.pulocationid = today.pulocationid
    AND today.pickup_date - earlier.pickup_date BETWEEN 1 AND 7
GROUP BY today.pulocationid, today.pickup_date, today.trips
