WITH {{kept_trips}}
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week, dayname(min(tpep_pickup_datetime)) AS day_name,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, avg(dur) AS avg_duration_minutes
FROM kept GROUP BY 1, 3
