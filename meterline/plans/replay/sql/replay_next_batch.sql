WITH trips AS (
    SELECT trip_id, source_file, source_row, count(*) OVER (ORDER BY trip_id DESC) AS from_here
    FROM $numbered_history
), states AS (
    SELECT run_id, saved IS NOT NULL AS readable, coalesce(saved, 0) AS last_trip_id FROM $saved_ids
)
SELECT states.*, coalesce(from_here, 0) AS remaining,
       trip_id AS next_first_id, trip_id + least(remaining, 50) - 1 AS next_last_id,
       source_file AS next_source_file, source_row AS next_source_row
FROM states ASOF LEFT JOIN trips ON last_trip_id < trip_id
