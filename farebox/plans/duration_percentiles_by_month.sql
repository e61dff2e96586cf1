WITH {{kept_trips}},
d AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, dur,
         row_number() OVER (PARTITION BY year(tpep_pickup_datetime), month(tpep_pickup_datetime) ORDER BY dur) AS rn,
         count(*) OVER (PARTITION BY year(tpep_pickup_datetime), month(tpep_pickup_datetime)) AS n
  FROM kept WHERE dur IS NOT NULL
)
SELECT year, month, max(n) AS trips_with_duration,
       min(CASE WHEN rn >= ceil(0.5 * n) THEN dur END) AS p50,
       min(CASE WHEN rn >= ceil(0.9 * n) THEN dur END) AS p90,
       min(CASE WHEN rn >= ceil(0.99 * n) THEN dur END) AS p99
FROM d GROUP BY 1, 2
