SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS quarter
FROM trip_records
