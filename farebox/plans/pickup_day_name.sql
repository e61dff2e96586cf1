SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, dayname(tpep_pickup_datetime) AS day_name
FROM trip_records
