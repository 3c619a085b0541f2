WITH delays AS (
    SELECT kafka_partition,
           (epoch_us(max(kafka_timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset))
               - epoch_us(kafka_timestamp)) / 1e6 AS seconds
    FROM trip_messages
)
SELECT kafka_partition, count(*) AS messages,
       count(*) FILTER (seconds > 0) AS out_of_order,
       count(*) FILTER (seconds > 60) AS over_minute,
       count(*) FILTER (seconds > 3600) AS over_hour,
       count(*) FILTER (seconds > 86400) AS over_day,
       count(*) FILTER (seconds > 7 * 86400) AS over_week,
       max(seconds) AS max_seconds
FROM delays
GROUP BY kafka_partition
