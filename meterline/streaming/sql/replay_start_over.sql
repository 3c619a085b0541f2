SELECT replay_no, source_file,
       replay_no * count(*) AS topic_messages,
       replay_no * count(*) FILTER (
           tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
               AND trip_distance > 0 AND fare_amount > 0
       ) AS raw_rows,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM $history_to_cleaned)) AS cleaned_rows
FROM $numbered_history, (VALUES (1), (2)) AS replays (replay_no)
GROUP BY replay_no, source_file
