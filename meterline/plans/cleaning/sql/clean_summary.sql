SELECT count(*) AS original_rows,
       count(*) FILTER (step = 10) AS cleaned_rows,
       original_rows - cleaned_rows AS removed_rows,
       100 * removed_rows / nullif(original_rows, 0) AS removal_pct,
       count(*) FILTER (step = 10 AND trip_distance BETWEEN 0.1 AND 200
           AND abs(fare_amount) >= 0.01) AS high_quality_rows,
       cleaned_rows - high_quality_rows AS low_quality_rows
FROM $judged_rows
