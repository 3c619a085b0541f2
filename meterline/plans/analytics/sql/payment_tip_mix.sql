SELECT district,
       CASE payment_type WHEN 1 THEN 'credit' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
                         WHEN 4 THEN 'dispute' ELSE 'other' END AS payment,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY district) AS trip_share,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM $clean_trips LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY district, payment
