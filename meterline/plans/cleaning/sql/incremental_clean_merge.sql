WITH fresh AS (
    SELECT * FROM $stream_ingest ANTI JOIN raw_trips USING (kafka_partition, kafka_offset)
), combined AS (
    SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM fresh
)
SELECT * EXCLUDE (ingestion_time), ingestion_time IS NULL AS is_new
FROM (WITH raw_trips AS (SELECT * FROM combined) SELECT * FROM $clean_trips)
