SELECT ['day_vendor', 'day', 'vendor', 'all'][grouping(pickup_date, vendorid) + 1] AS grain,
       pickup_date, vendorid,
       count(*) AS trips, sum(trip_distance) AS miles, sum(fare_amount) AS fares,
       sum(tip_amount) AS tips, sum(total_amount) AS revenue
FROM (SELECT *, pickup_ts::DATE AS pickup_date FROM $timed_trips)
GROUP BY CUBE (pickup_date, vendorid)
HAVING count(*) > 0
