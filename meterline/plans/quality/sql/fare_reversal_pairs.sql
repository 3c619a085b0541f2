WITH ranked AS (
    SELECT *, abs(fare_amount) AS amount, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, fare_amount
        ORDER BY source_file, source_row
    ) AS k
    FROM trip_history WHERE NOT isnan(fare_amount)
)
SELECT refund.source_file AS refund_file, refund.source_row AS refund_row, amount,
       charge.source_file AS charge_file, charge.source_row AS charge_row
FROM (SELECT * FROM ranked WHERE fare_amount < 0) AS refund
LEFT JOIN (SELECT * FROM ranked WHERE fare_amount > 0) AS charge
USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount, k)
