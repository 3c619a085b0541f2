SELECT pickup_ts::DATE AS pickup_date, vendorid, count(*) AS trips,
       count(*) FILTER (reported IS NULL) AS unreported,
       count(*) FILTER (total_amount - reported > 0.005) AS too_low,
       count(*) FILTER (reported - total_amount > 0.005) AS too_high,
       coalesce(sum(abs(reported - total_amount)) FILTER (abs(reported - total_amount) > 0.005),
           0) AS gap_amount
FROM $timed_trips
JOIN (SELECT trip_id, total_amount AS reported FROM $judged_rows WHERE step = 10) USING (trip_id)
GROUP BY ALL
