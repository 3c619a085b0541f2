WITH ids AS (
    SELECT 'raw' AS table_name, trip_id, count(*) AS n FROM raw_trips GROUP BY trip_id
    UNION ALL
    SELECT 'cleaned', trip_id, count(*) FROM $clean_trips GROUP BY trip_id
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (trip_id IS NULL), 0)::BIGINT AS null_ids,
       count(trip_id) AS distinct_ids,
       count(trip_id) FILTER (n > 1) AS repeated_ids,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM (VALUES ('raw'), ('cleaned')) AS t (table_name) LEFT JOIN ids USING (table_name)
GROUP BY table_name
