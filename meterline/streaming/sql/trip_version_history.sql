WITH sent AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (trip_id, kafka_timestamp, kafka_partition, kafka_offset)))
               AS trip,
           row_number() OVER (
               PARTITION BY trip_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
           ) AS place,
           count(*) OVER (PARTITION BY trip_id) AS places
    FROM $stream_ingest
), openings AS (
    SELECT * FROM sent
    QUALIFY trip IS DISTINCT FROM lag(trip) OVER (PARTITION BY trip_id ORDER BY place)
)
SELECT trip_id, row_number() OVER in_order AS version_no,
       kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, places + 1) - place AS messages,
       * EXCLUDE (trip_id, kafka_timestamp, kafka_partition, kafka_offset, trip, place, places)
FROM openings
WINDOW in_order AS (PARTITION BY trip_id ORDER BY place)
