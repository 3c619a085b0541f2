SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (passenger_count IS NULL
           OR isnan(passenger_count)) AS missing_passenger_count,
       count(*) FILTER (ratecodeid IS NULL OR isnan(ratecodeid)) AS missing_ratecodeid
FROM trip_history
GROUP BY source_file
