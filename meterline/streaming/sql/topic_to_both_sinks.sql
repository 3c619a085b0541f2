SELECT trip_id, coalesce(landed, 0) AS raw_rows, stored IS NOT NULL AS in_store, store_fare
FROM (SELECT trip_id, count(*) AS landed FROM $stream_ingest GROUP BY trip_id)
FULL JOIN (
    SELECT trip_id, true AS stored, first(fare_amount ORDER BY sent) AS store_fare
    FROM $storable_messages GROUP BY trip_id
) USING (trip_id)
