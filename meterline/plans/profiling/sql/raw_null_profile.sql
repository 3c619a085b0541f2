WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), unfilled AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM $raw_values)
        ON COLUMNS(*) INTO NAME column_name VALUE null_or_nan
)
SELECT column_name, (SELECT count(*) FROM raw_trips) AS total_rows, null_rows,
       null_or_nan - null_rows AS nan_rows
FROM nulls JOIN unfilled USING (column_name)
