SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM trip_records
