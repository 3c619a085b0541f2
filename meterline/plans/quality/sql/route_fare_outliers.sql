SELECT trip_id, pulocationid, dolocationid, fare_amount,
       quantile_cont(fare_amount, 0.25) OVER route AS q1,
       quantile_cont(fare_amount, 0.75) OVER route AS q3
FROM $clean_trips
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY count(*) OVER route >= 10
    AND fare_amount NOT BETWEEN q1 - 3 * (q3 - q1) - 0.0001 AND q3 + 3 * (q3 - q1) + 0.0001
