WITH {{kept_trips}},
air AS (SELECT DISTINCT location_id FROM zone_lookup WHERE service_zone = 'Airports'),
t AS (
  SELECT k.*, k.PULocationID IN (SELECT location_id FROM air) AS from_air,
         k.DOLocationID IN (SELECT location_id FROM air) AS to_air
  FROM kept k
)
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, CAST(sum(CASE WHEN from_air THEN 1 ELSE 0 END) AS BIGINT) AS from_airport,
       avg(fare_amount) AS avg_fare, sum(airport_fee) AS airport_fees
FROM t WHERE from_air OR to_air GROUP BY 1, 2
