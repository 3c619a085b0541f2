WITH firsts AS (
    SELECT *,
           abs(epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts)))
               / 60 AS taken
    FROM $judged_rows WHERE step > 2
)
SELECT coalesce(nullif(concat_ws(',',
           if(taken > 0, NULL, 'duration'),
           if(trip_distance > 0, NULL, 'distance'),
           if(abs(fare_amount) > 0, NULL, 'fare'),
           if(trip_distance / nullif(taken, 0) * 60 <= 150, NULL, 'speed'),
           if(taken <= 1440, NULL, 'too_long'),
           if(pulocationid BETWEEN 1 AND 999 AND dolocationid BETWEEN 1 AND 999, NULL, 'location'),
           if(payment_type IS NOT NULL, NULL, 'payment')
       ), ''), 'none') AS failed_rules,
       count(*) AS trips
FROM firsts
GROUP BY ALL
