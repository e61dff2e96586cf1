SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60.0 AS trip_duration_minutes
FROM trip_records
