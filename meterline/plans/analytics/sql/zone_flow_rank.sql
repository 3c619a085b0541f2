-- Every jump restarts the walk evenly, so a zone's score is in proportion to its visits between two
-- jumps.
WITH RECURSIVE moves AS (
    SELECT pulocationid, dolocationid,
           count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS chance
    FROM $clean_trips GROUP BY pulocationid, dolocationid
), visits (hop, locationid, weight) AS (
    SELECT 0, zone, 1::DOUBLE
    FROM (SELECT pulocationid AS zone FROM moves UNION SELECT dolocationid FROM moves)
    UNION ALL
    SELECT hop + 1, dolocationid, sum(0.85 * chance * weight)
    FROM visits JOIN moves ON pulocationid = locationid
    WHERE hop < 200
    GROUP BY hop, dolocationid
)
SELECT locationid, sum(weight) / sum(sum(weight)) OVER () AS score FROM visits GROUP BY locationid
