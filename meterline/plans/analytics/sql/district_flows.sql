SELECT *, trips / sum(trips) OVER (PARTITION BY week_start, from_district) AS origin_share
FROM (
    SELECT date_trunc('week', pickup_ts)::DATE AS week_start, origin.district AS from_district,
           destination.district AS to_district, count(*) AS trips, sum(total_amount) AS revenue
    FROM $timed_trips
    LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
