SELECT kafka_timestamp::DATE AS message_date, count(*) AS messages,
       quantile_cont(delay, 0.5) AS p50_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds
FROM (
    SELECT kafka_timestamp,
           (epoch_us(ingestion_time) - epoch_us(kafka_timestamp)) / 1000000 AS delay
    FROM raw_trips
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset
        ORDER BY ingestion_time) = 1
)
GROUP BY ALL
