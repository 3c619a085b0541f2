SELECT ingestion_date, vendorid, sum(n)::BIGINT AS raw_rows,
       sum(if(step = 10, n, 0))::BIGINT AS accepted_rows,
       sum(if(step = 10, high_quality, 0))::BIGINT AS high_quality_rows,
       (raw_rows - accepted_rows) / raw_rows AS reject_rate,
       first(rule_name ORDER BY n DESC, step) FILTER (step < 10) AS top_rule
FROM (
    SELECT ingestion_time::DATE AS ingestion_date, vendorid, step, rule_name, count(*) AS n,
           count(*) FILTER (trip_distance BETWEEN 0.1 AND 200
               AND abs(fare_amount) >= 0.01) AS high_quality
    FROM $judged_rows GROUP BY ALL
)
GROUP BY ingestion_date, vendorid
