-- The cleaned trips that have both times.
SELECT * FROM $clean_trips WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
