WITH RECURSIVE kept (pass, pulocationid, mph) AS (
    SELECT 0, pulocationid, avg_speed_mph FROM $clean_trips
    UNION ALL
    SELECT pass + 1, pulocationid, mph FROM kept
    WHERE pass < 10
    WINDOW zone AS (PARTITION BY pulocationid)
    QUALIFY coalesce(abs(mph - avg(mph) OVER zone) <= 3 * stddev_samp(mph) OVER zone + 0.000001,
        true)
)
SELECT pulocationid, count(*) FILTER (pass = 0) AS trips, count(*) FILTER (pass = 10) AS kept_trips,
       avg(mph) FILTER (pass = 10) AS mean_mph, min(mph) FILTER (pass = 10) AS min_mph,
       max(mph) FILTER (pass = 10) AS max_mph
FROM kept
GROUP BY pulocationid
