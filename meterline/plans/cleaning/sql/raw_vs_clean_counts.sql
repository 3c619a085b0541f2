SELECT column_name, raw_filled, cleaned_filled
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM $clean_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE cleaned_filled)
LEFT JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM $raw_values)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_filled)
USING (column_name)
