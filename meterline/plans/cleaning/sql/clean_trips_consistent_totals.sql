WITH repaired AS (
    SELECT * REPLACE (coalesce(abs(cbd_congestion_fee), 0) AS cbd_congestion_fee) FROM $clean_trips
)
SELECT * REPLACE (
    fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
        + congestion_surcharge + airport_fee + cbd_congestion_fee AS total_amount
)
FROM repaired
