WITH RECURSIVE legs AS (
    SELECT pulocationid AS from_zone, dolocationid AS to_zone,
           median(trip_duration_minutes) AS direct_minutes
    FROM $clean_trips
    WHERE is_high_quality AND pulocationid != dolocationid
    GROUP BY ALL HAVING count(*) >= 3
), best (from_zone, to_zone, best_minutes) USING KEY (from_zone, to_zone) AS (
    SELECT * FROM legs
    UNION ALL
    SELECT head.from_zone, legs.to_zone, min(head.best_minutes + direct_minutes)
    FROM best AS head
    JOIN legs ON legs.from_zone = head.to_zone AND legs.to_zone != head.from_zone
    LEFT JOIN recurring.best AS known ON known.from_zone = head.from_zone
        AND known.to_zone = legs.to_zone
    WHERE coalesce(head.best_minutes + direct_minutes < known.best_minutes, true)
    GROUP BY head.from_zone, legs.to_zone
)
SELECT * FROM best LEFT JOIN legs USING (from_zone, to_zone)
