WITH accepted AS (
    SELECT *, NULL AS ingestion_time,
           abs(epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts)))
               / 60 AS minutes,
           trip_distance / nullif(minutes, 0) * 60 AS mph
    FROM $stream_ingest
    WHERE minutes > 0 AND mph <= 150 AND minutes <= 1440
      AND pulocationid BETWEEN 1 AND 999 AND dolocationid BETWEEN 1 AND 999
      AND payment_type IS NOT NULL
)
SELECT * EXCLUDE (ingestion_time) FROM $repaired_rows
