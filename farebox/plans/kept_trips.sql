-- Cleaned trips: rows of both file formats in target types whose pickup lies
-- in the month named by their file.  Identical rows all stay.
trip_rows AS (
  SELECT source_file, CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee
  FROM trip_records
  UNION ALL
  SELECT source_file, CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
         store_and_fwd_flag, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
         CAST(payment_type AS INTEGER), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
  FROM legacy_trip_records
),
named AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
                 THEN CAST(strptime(substr(source_file, 17, 7), '%Y-%m') AS DATE) END AS file_period
  FROM trip_rows
),
kept AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60.0 AS dur
  FROM named
  WHERE tpep_pickup_datetime >= file_period AND tpep_pickup_datetime < file_period + INTERVAL 1 MONTH
)
