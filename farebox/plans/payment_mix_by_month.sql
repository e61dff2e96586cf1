WITH {{kept_trips}},
c AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         payment_type, count(*) AS trips, sum(total_amount) AS revenue
  FROM kept GROUP BY 1, 2, 3
)
SELECT year, month, payment_type, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS trip_share, revenue FROM c
