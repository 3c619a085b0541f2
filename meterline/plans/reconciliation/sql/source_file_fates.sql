WITH sightings AS (
    SELECT trip_id, if(step = 10, 1, 2) AS stage FROM $judged_rows
    UNION ALL
    SELECT coalesce(trip_id, try_cast(regexp_extract(msg_key::VARCHAR, '^[0-9]{1,18}$') AS BIGINT)),
           if(reason IS NULL, 3, 4)
    FROM $gated_messages JOIN trip_messages USING (kafka_partition, kafka_offset)
    UNION ALL
    SELECT trip_id, if(is_confirmed, 5, 6) FROM $distinct_sends
), furthest AS (
    SELECT trip_id, min(stage) AS stage FROM sightings GROUP BY trip_id
)
SELECT source_file, count(*) AS source_rows,
       count(*) FILTER (stage = 1) AS cleaned,
       count(*) FILTER (stage = 2) AS rejected,
       count(*) FILTER (stage = 3) AS waiting,
       count(*) FILTER (stage = 4) AS dropped,
       count(*) FILTER (stage = 5) AS vanished,
       count(*) FILTER (stage = 6) AS send_failed,
       count(*) FILTER (stage IS NULL) AS untraced
FROM $numbered_history LEFT JOIN furthest USING (trip_id)
GROUP BY source_file
