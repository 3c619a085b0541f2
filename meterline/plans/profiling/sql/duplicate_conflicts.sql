WITH versions AS (
    SELECT DISTINCT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset, ingestion_time)
    FROM $raw_values
), varying AS (
    UNPIVOT (SELECT trip_id, count(DISTINCT [COLUMNS(* EXCLUDE (trip_id))]) FROM versions
        GROUP BY trip_id)
    ON COLUMNS(* EXCLUDE (trip_id)) INTO NAME column_name VALUE different
), repeated AS (
    SELECT trip_id, count(*) AS row_count,
           count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
           count(DISTINCT ingestion_time) AS loads
    FROM raw_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
)
SELECT trip_id, row_count, messages, versions,
       CASE WHEN versions > 1 THEN 'conflict' WHEN messages > 1 THEN 'resent'
            WHEN loads > 1 THEN 'reloaded' ELSE 'copied' END AS cause,
       differing_columns
FROM repeated
JOIN (SELECT trip_id, count(*) AS versions FROM versions GROUP BY trip_id) USING (trip_id)
LEFT JOIN (
    SELECT trip_id, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM varying WHERE different > 1 GROUP BY trip_id
) USING (trip_id)
