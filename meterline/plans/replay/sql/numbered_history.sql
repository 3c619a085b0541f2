-- The history with its trip ids.
SELECT row_number() OVER (ORDER BY source_file, source_row) AS trip_id, * FROM $payload_round_trip
