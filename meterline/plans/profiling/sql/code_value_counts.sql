WITH trips AS (SELECT * FROM $raw_values)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'vendorid' AS column_name, vendorid::DOUBLE AS number_value, NULL::VARCHAR AS text_value
    FROM trips
    UNION ALL SELECT 'passenger_count', passenger_count, NULL FROM trips
    UNION ALL SELECT 'ratecodeid', ratecodeid, NULL FROM trips
    UNION ALL SELECT 'payment_type', payment_type, NULL FROM trips
    UNION ALL SELECT 'store_and_fwd_flag', NULL, store_and_fwd_flag FROM trips
)
GROUP BY ALL
