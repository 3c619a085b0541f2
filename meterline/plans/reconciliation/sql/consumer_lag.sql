SELECT kafka_partition, count(kafka_offset) AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, landed_offset,
       count(kafka_offset) FILTER (coalesce(kafka_offset > landed_offset, true)) AS waiting,
       min(kafka_timestamp) FILTER (coalesce(kafka_offset > landed_offset, true)) AS oldest_waiting
FROM trip_messages
FULL JOIN (SELECT kafka_partition, max(kafka_offset) AS landed_offset FROM raw_trips GROUP BY ALL)
    USING (kafka_partition)
GROUP BY ALL
