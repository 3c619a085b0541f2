WITH former AS (
    SELECT * FROM $stored_values
), latest AS (
    SELECT * EXCLUDE (sent) FROM $storable_messages
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sent DESC) = 1
)
SELECT *, CASE WHEN trip_id NOT IN (SELECT trip_id FROM former) THEN 'inserted'
               WHEN trip_id IN (SELECT trip_id
                   FROM (SELECT * FROM latest EXCEPT SELECT * FROM former)) THEN 'updated'
               ELSE 'unchanged' END AS merge_action
FROM (SELECT * FROM latest UNION ALL SELECT * FROM former ANTI JOIN latest USING (trip_id))
