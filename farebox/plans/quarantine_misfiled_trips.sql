WITH {{kept_trips}}
SELECT source_file, file_period, tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID, total_amount,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' ELSE 'wrong_month' END AS reason
FROM named
WHERE tpep_pickup_datetime IS NULL
   OR NOT coalesce(tpep_pickup_datetime >= file_period AND tpep_pickup_datetime < file_period + INTERVAL 1 MONTH, false)
