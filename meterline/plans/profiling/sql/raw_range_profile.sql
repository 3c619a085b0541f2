WITH amounts AS (
    UNPIVOT (SELECT COLUMNS(['pulocationid', 'dolocationid', 'trip_distance',
        'fare_amount'])::DOUBLE FROM $raw_values)
    ON COLUMNS(*) INTO NAME column_name VALUE amount
)
SELECT column_name, min(amount) AS min_value, max(amount) AS max_value,
       count(*) FILTER (amount <= 0) AS nonpositive_rows
FROM (VALUES ('pulocationid'), ('dolocationid'), ('trip_distance'),
    ('fare_amount')) AS c (column_name)
LEFT JOIN amounts USING (column_name)
GROUP BY column_name
