SELECT source_file, count(*) AS source_rows, min(h.trip_id) AS first_trip_id,
       max(h.trip_id) AS last_trip_id,
       count(r.trip_id) AS in_raw, count(s.trip_id) AS in_store,
       count(*) FILTER (r.trip_id IS NULL AND s.trip_id IS NULL) AS in_neither
FROM $numbered_history AS h
LEFT JOIN (SELECT DISTINCT trip_id FROM raw_trips) AS r ON r.trip_id = h.trip_id
LEFT JOIN trip_store AS s ON s.trip_id = h.trip_id
GROUP BY source_file
