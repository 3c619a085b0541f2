SELECT pulocationid,
       row_number() OVER (PARTITION BY pulocationid
           ORDER BY count(*) DESC, dolocationid)::INT AS route_rank,
       dolocationid, zone_name AS dropoff_zone_name, count(*) AS trips,
       avg(fare_amount) AS mean_fare,
       median(trip_duration_minutes) AS median_minutes
FROM $clean_trips LEFT JOIN taxi_zones ON locationid = dolocationid
GROUP BY pulocationid, dolocationid, zone_name
QUALIFY route_rank <= 5
