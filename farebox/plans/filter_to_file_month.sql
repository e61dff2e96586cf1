SELECT * FROM trip_records
WHERE regexp_matches(source_file, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
  AND tpep_pickup_datetime >= strptime(substr(source_file, 17, 7), '%Y-%m')
  AND tpep_pickup_datetime < strptime(substr(source_file, 17, 7), '%Y-%m') + INTERVAL 1 MONTH
