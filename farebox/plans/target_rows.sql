-- Cleaned trips that fit the target, as target rows: kept by the month rule,
-- flag at most one character, with the derived columns.
loadable AS (
  SELECT source_file, file_period, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         dur AS trip_duration_minutes, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
         dayname(tpep_pickup_datetime) AS day_name, monthname(tpep_pickup_datetime) AS month_name,
         CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS quarter
  FROM kept WHERE store_and_fwd_flag IS NULL OR length(store_and_fwd_flag) <= 1
)
