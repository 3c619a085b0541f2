SELECT * FROM trip_store
UNION ALL
SELECT * EXCLUDE (sent) FROM $storable_messages ANTI JOIN trip_store USING (trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sent) = 1
