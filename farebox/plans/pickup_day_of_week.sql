SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week
FROM trip_records
