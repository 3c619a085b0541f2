SELECT time_bucket(INTERVAL 10 MINUTE, kafka_timestamp) AS window_start, count(*) AS messages,
       count(reason) AS dropped, count(*) FILTER (NOT well_formed) AS malformed,
       10 * dropped > messages AS alert
FROM $gated_messages
GROUP BY window_start
