WITH {{kept_trips}},
c AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         VendorID, count(*) AS trips
  FROM kept GROUP BY 1, 2, 3
)
SELECT year, month, VendorID, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share FROM c
