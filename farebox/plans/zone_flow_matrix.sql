WITH {{kept_trips}}
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       avg(dur) AS avg_duration_minutes
FROM kept GROUP BY 1, 2
