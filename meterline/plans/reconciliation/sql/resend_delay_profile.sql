WITH sends AS (
    SELECT DISTINCT trip_id, kafka_timestamp, kafka_partition, kafka_offset
    FROM raw_trips WHERE trip_id IS NOT NULL
), delays AS (
    SELECT kafka_timestamp::DATE AS message_date,
           (epoch_us(kafka_timestamp) - epoch_us(min(kafka_timestamp) OVER trip)) / 1e6 AS seconds
    FROM sends
    WINDOW trip AS (PARTITION BY trip_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
    QUALIFY row_number() OVER trip > 1
)
SELECT message_date, count(*) AS resends,
       count(*) FILTER (seconds > 60) AS over_minute,
       count(*) FILTER (seconds > 3600) AS over_hour,
       count(*) FILTER (seconds > 86400) AS over_day,
       count(*) FILTER (seconds > 7 * 86400) AS over_week,
       max(seconds) AS max_seconds
FROM delays
GROUP BY message_date
