SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, monthname(tpep_pickup_datetime) AS month_name
FROM trip_records
