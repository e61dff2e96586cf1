WITH {{kept_trips}}
SELECT k.VendorID, k.tpep_pickup_datetime, k.tpep_dropoff_datetime, k.passenger_count, k.trip_distance, k.RatecodeID,
       k.store_and_fwd_flag, k.PULocationID, k.DOLocationID, k.payment_type, k.fare_amount, k.extra, k.mta_tax, k.tip_amount,
       k.tolls_amount, k.improvement_surcharge, k.total_amount, k.congestion_surcharge, k.airport_fee,
       k.dur AS trip_duration_minutes, CAST(year(k.tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(k.tpep_pickup_datetime) AS INTEGER) AS month, CAST(dayofweek(k.tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       dayname(k.tpep_pickup_datetime) AS day_name, monthname(k.tpep_pickup_datetime) AS month_name,
       CAST(quarter(k.tpep_pickup_datetime) AS INTEGER) AS quarter,
       pu.borough AS pu_borough, pu.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
FROM kept k
LEFT JOIN zone_lookup pu ON pu.location_id = k.PULocationID
LEFT JOIN zone_lookup dz ON dz.location_id = k.DOLocationID
