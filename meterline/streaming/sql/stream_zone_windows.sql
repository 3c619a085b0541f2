SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(back) AS window_start, pulocationid,
       count(*) AS messages, sum(fare_amount) AS fare_sum
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM $stream_ingest)
GROUP BY ALL
