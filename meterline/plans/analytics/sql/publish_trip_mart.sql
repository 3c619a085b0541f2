SELECT trip_id, pickup_ts::DATE AS pickup_date, isodow(pickup_ts)::INT AS pickup_weekday,
       pulocationid, pickup.district AS pickup_district, pickup.zone_name AS pickup_zone_name,
       dolocationid, dropoff.district AS dropoff_district, dropoff.zone_name AS dropoff_zone_name,
       CASE payment_type WHEN 1 THEN 'credit' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
            WHEN 4 THEN 'dispute' ELSE 'other' END AS payment,
       trip_distance, trip_duration_minutes, fare_amount, tip_amount, total_amount
FROM $clean_trips
LEFT JOIN taxi_zones AS pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones AS dropoff ON dropoff.locationid = dolocationid
