WITH raw_trips AS (SELECT * FROM $legacy_values)
SELECT * FROM $clean_trips
