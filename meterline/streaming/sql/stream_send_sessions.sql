WITH gaps AS (
    SELECT kafka_partition, kafka_timestamp,
           epoch_us(kafka_timestamp) - lag(epoch_us(kafka_timestamp))
               OVER (PARTITION BY kafka_partition ORDER BY kafka_timestamp) AS silence
    FROM trip_messages
), numbered AS (
    SELECT *,
           count(*) FILTER (silence > 60000000)
               OVER (PARTITION BY kafka_partition ORDER BY kafka_timestamp) AS burst
    FROM gaps
)
SELECT kafka_partition, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end,
       count(*) AS messages
FROM numbered
GROUP BY kafka_partition, burst
