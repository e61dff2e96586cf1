SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60.0 AS trip_duration_minutes,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week, dayname(tpep_pickup_datetime) AS day_name,
       monthname(tpep_pickup_datetime) AS month_name, CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS quarter
FROM trip_records
