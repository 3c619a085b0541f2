SELECT * FROM $clean_trips WHERE trip_id = 430
