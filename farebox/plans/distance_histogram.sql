WITH {{kept_trips}}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CASE WHEN trip_distance IS NULL THEN 'null' WHEN trip_distance < 0 THEN '<0' WHEN trip_distance = 0 THEN '0'
            WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 2 THEN '1-2' WHEN trip_distance <= 5 THEN '2-5'
            WHEN trip_distance <= 10 THEN '5-10' WHEN trip_distance <= 20 THEN '10-20' WHEN trip_distance <= 50 THEN '20-50'
            ELSE '50+' END AS bucket,
       count(*) AS trips
FROM kept GROUP BY 1, 2, 3
