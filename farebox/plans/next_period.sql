SELECT max(tpep_pickup_datetime) AS latest_pickup,
       CAST(date_trunc('month', max(tpep_pickup_datetime)) + INTERVAL 1 MONTH AS DATE) AS next_period
FROM warehouse_trips GROUP BY year, month
