SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year
FROM trip_records
