-- Each price is the slope of the fare on the part of its quantity that the other quantity does not
-- explain.
WITH trips AS (
    SELECT ratecodeid, trip_distance AS x, trip_duration_minutes AS t, fare_amount AS y,
           x - t * regr_slope(x, t) OVER code AS x_alone,
           t - x * regr_slope(t, x) OVER code AS t_alone
    FROM $clean_trips
    WHERE is_high_quality AND ratecodeid IS NOT NULL AND trip_duration_minutes <= 180
        AND fare_amount <= 500
    WINDOW code AS (PARTITION BY ratecodeid)
), solvable AS (
    SELECT ratecodeid FROM trips GROUP BY ratecodeid
    HAVING min(x) < max(x) AND min(t) < max(t) AND corr(x, t) ** 2 <= 0.9999
), fits AS (
    SELECT ratecodeid, regr_slope(y, x_alone) AS mile, regr_slope(y, t_alone) AS minute,
           avg(y) - mile * avg(x) - minute * avg(t) AS base
    FROM trips SEMI JOIN solvable USING (ratecodeid) GROUP BY ratecodeid
)
SELECT ratecodeid, count(*) AS trips, if(abs(base) < 0.000001, 0, base) AS base_fare,
       if(abs(mile) < 0.000001, 0, mile) AS per_mile,
       if(abs(minute) < 0.000001, 0, minute) AS per_minute
FROM trips LEFT JOIN fits USING (ratecodeid)
GROUP BY ALL
HAVING count(*) >= 30
