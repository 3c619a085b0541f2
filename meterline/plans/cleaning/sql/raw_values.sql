-- The raw rows with NaN as null.
-- NaN is tested as text, because DuckDB may fold a numeric test away on Parquet statistics, which
-- leave NaN out.
SELECT trip_id, vendorid,
       if(COLUMNS('passenger|distance|ratecode')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('passenger|distance|ratecode')),
       store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       if(COLUMNS('_amount|extra|_tax|_surcharge|_fee')::VARCHAR LIKE '%nan', NULL,
           COLUMNS('_amount|extra|_tax|_surcharge|_fee')),
       kafka_timestamp, kafka_partition, kafka_offset, pickup_ts, dropoff_ts, ingestion_time
FROM raw_trips
