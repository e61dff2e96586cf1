SELECT max(tpep_pickup_datetime) AS high_water_mark,
       CAST(date_trunc('month', max(tpep_pickup_datetime)) + INTERVAL 1 MONTH AS DATE) AS next_period
FROM warehouse_trips
