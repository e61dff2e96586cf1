WITH {{kept_trips}}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       monthname(min(tpep_pickup_datetime)) AS month_name, count(*) AS trips, sum(passenger_count) AS passengers,
       sum(trip_distance) AS distance_miles, sum(fare_amount) AS fare_total, sum(total_amount) AS revenue,
       avg(dur) AS avg_duration_minutes
FROM kept GROUP BY 1, 2
