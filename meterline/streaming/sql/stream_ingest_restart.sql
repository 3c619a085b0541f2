SELECT kafka_partition, kafka_timestamp::DATE AS message_date, count(*) AS rows_written,
       count(DISTINCT kafka_offset) AS distinct_offsets, count(DISTINCT trip_id) AS distinct_trips,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM $stream_ingest
GROUP BY ALL
