WITH {{kept_trips}}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, count(DISTINCT (PULocationID, DOLocationID)) AS routes
FROM kept GROUP BY 1, 2
