SELECT isodow(pickup_ts)::INT AS day_of_week, hour(pickup_ts)::INT AS hour_of_day,
       count(*) AS trips,
       60 * sum(trip_distance) / sum(trip_duration_minutes) AS overall_mph,
       median(avg_speed_mph) AS median_mph
FROM $timed_trips
WHERE is_high_quality
GROUP BY ALL
