UNPIVOT (
    SELECT count(*) FILTER (step > 2 AND pickup_ts IS NULL) AS null_pickup,
           count(*) FILTER (step > 2 AND dropoff_ts IS NULL) AS null_dropoff,
           count(*) FILTER (step > 3 AND trip_distance <= 0) AS distance_not_positive,
           count(*) FILTER (step > 4 AND fare_amount = 0) AS fare_zero,
           count(*) FILTER (step > 5 AND mph > 150) AS speed_over_limit,
           count(*) FILTER (step > 6 AND minutes > 1440) AS duration_over_limit,
           count(*) FILTER (step > 7 AND pulocationid NOT BETWEEN 1 AND 263) AS pickup_zone_outside,
           count(*) FILTER (step > 7
               AND dolocationid NOT BETWEEN 1 AND 263) AS dropoff_zone_outside,
           count(*) FILTER (step > 8 AND payment_type IS NOT NULL) AS payment_present
    FROM $judged_rows
) ON COLUMNS(*) INTO NAME check_name VALUE row_count
