SELECT vendorid, count(*) AS trips,
       count(*) FILTER (dropoff_ts < pickup_ts) AS times_swapped,
       count(*) FILTER (passenger_count < 0) AS passengers_negative,
       count(*) FILTER (passenger_count = 0) AS passengers_zero,
       count(*) FILTER (fare_amount < 0) AS fare_negative,
       count(*) FILTER (list_min(fees) < 0) AS fee_negative,
       count(*) FILTER (list_count(fees) < 7) AS fee_missing,
       count(*) FILTER (congestion_surcharge < 0) AS congestion_negative
FROM (
    SELECT *, [extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee] AS fees
    FROM $judged_rows WHERE step = 10
)
GROUP BY vendorid
