WITH amounts AS (
    UNPIVOT (SELECT trip_distance, fare_amount, total_amount FROM $clean_trips)
    ON COLUMNS(*) INTO NAME metric VALUE amount
)
SELECT metric, count(amount) AS value_count, avg(amount) AS mean_value,
       stddev_samp(amount) AS stddev_value, min(amount) AS min_value, max(amount) AS max_value
FROM (VALUES ('trip_distance'), ('fare_amount'), ('total_amount')) AS m (metric)
LEFT JOIN amounts USING (metric)
GROUP BY metric
