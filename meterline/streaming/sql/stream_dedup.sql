-- For a topic small enough to be read in one batch; otherwise a later message of a trip may arrive
-- first.
SELECT * FROM $stream_ingest
QUALIFY row_number() OVER (PARTITION BY trip_id
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
